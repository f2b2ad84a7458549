-- Current load table.
SELECT * FROM load_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, dataset ORDER BY update_time DESC, area_code, map_code, load_mw, source_file) = 1
