-- Current wind and solar forecast table.
SELECT * FROM res_forecast_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, area_code, map_code, day_ahead_mw, intraday_mw, current_mw) = 1
