-- Current generation table.
SELECT * FROM generation_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, area_code, map_code, generation_mw, consumption_mw) = 1
