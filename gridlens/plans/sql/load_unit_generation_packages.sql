-- Current unit output table.
SELECT * FROM unit_generation QUALIFY row_number() OVER (PARTITION BY ts, unit_code ORDER BY update_time DESC, resolution_code, area_code, area_display_name, map_code, unit_name, production_type, installed_mw, generation_mw, consumption_mw) = 1
