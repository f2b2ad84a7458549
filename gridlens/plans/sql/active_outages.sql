-- Latest version per outage period, then only Active periods still open after the reference moment.
WITH o AS (
  SELECT * REPLACE (CAST(version AS INTEGER) AS version) FROM outage_rows
  QUALIFY row_number() OVER (PARTITION BY instance_code, CAST(version AS INTEGER), start_outage, end_outage, start_series, end_series,
                                          asset_code, status, type ORDER BY update_time DESC) = 1),
l AS (
  SELECT * FROM o
  QUALIFY row_number() OVER (PARTITION BY instance_code, asset_code, start_series, end_series
                             ORDER BY version DESC NULLS LAST, update_time DESC NULLS LAST, status, type) = 1)
SELECT instance_code, asset_code, start_series, end_series, version, lower(type) AS layer, area_display_name, map_code,
       asset_name, asset_type, production_type, available_mw, reason, update_time
FROM l WHERE status = 'Active' AND coalesce(end_series, end_outage) > TIMESTAMPTZ '2025-11-20 10:30:00+00'
