-- Generation minus own consumption per current generation row.
WITH c AS (
  SELECT * FROM generation_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type
                                                           ORDER BY update_time DESC, generation_mw, consumption_mw) = 1)
SELECT area_display_name, area_type_code, production_type, ts, coalesce(generation_mw, 0) - coalesce(consumption_mw, 0) AS net_mw
FROM c WHERE generation_mw IS NOT NULL OR consumption_mw IS NOT NULL
