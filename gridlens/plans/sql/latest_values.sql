-- Newest row per load series by time, then fetch time.
SELECT resolution_code, area_display_name, area_type_code, dataset, ts, load_mw, update_time
FROM load_rows
QUALIFY row_number() OVER (PARTITION BY resolution_code, area_display_name, area_type_code, dataset
                           ORDER BY ts DESC NULLS LAST, update_time DESC NULLS LAST, area_code, map_code, load_mw, source_file) = 1
