-- All versions of every outage, one row per full natural key.
SELECT * REPLACE (CAST(version AS INTEGER) AS version) FROM outage_rows QUALIFY row_number() OVER (PARTITION BY instance_code, CAST(version AS INTEGER), start_outage, end_outage, start_series, end_series, asset_code, status, type ORDER BY update_time DESC, area_code, area_display_name, area_type_code, map_code, asset_name, asset_type, production_type, available_mw, reason, reason_text, publication_time) = 1
