-- Wind and solar forecasts, one row per horizon with a value.
WITH r AS (SELECT * FROM res_forecast_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, day_ahead_mw, intraday_mw, current_mw) = 1)
SELECT area_display_name, area_type_code, production_type, ts, 'day_ahead' AS horizon, day_ahead_mw AS value FROM r WHERE day_ahead_mw IS NOT NULL
UNION ALL SELECT area_display_name, area_type_code, production_type, ts, 'intraday', intraday_mw FROM r WHERE intraday_mw IS NOT NULL
UNION ALL SELECT area_display_name, area_type_code, production_type, ts, 'current', current_mw FROM r WHERE current_mw IS NOT NULL
