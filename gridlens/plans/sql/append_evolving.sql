-- Generation rows followed by forecast rows, matched by name with a widened schema.
SELECT ts, resolution_code, area_code, area_display_name, area_type_code, map_code, production_type, generation_mw, consumption_mw, update_time,
       NULL::DOUBLE AS day_ahead_mw, NULL::DOUBLE AS intraday_mw, NULL::DOUBLE AS current_mw FROM generation_rows
UNION ALL
SELECT ts, resolution_code, area_code, area_display_name, area_type_code, map_code, production_type, NULL, NULL, update_time,
       day_ahead_mw, intraday_mw, current_mw FROM res_forecast_rows
