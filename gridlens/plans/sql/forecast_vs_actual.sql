-- Actual wind and solar beside their forecasts.
WITH g AS (SELECT * FROM generation_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1),
r AS (SELECT * FROM res_forecast_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, day_ahead_mw, intraday_mw, current_mw) = 1),
ra AS (SELECT area_display_name, production_type, ts, avg(day_ahead_mw) AS day_ahead_mw, avg(intraday_mw) AS intraday_mw, avg(current_mw) AS current_mw FROM r GROUP BY 1, 2, 3)
SELECT g.area_display_name, g.production_type, g.ts, g.generation_mw AS actual_mw, ra.day_ahead_mw, ra.intraday_mw, ra.current_mw
FROM g LEFT JOIN ra USING (area_display_name, production_type, ts)
WHERE g.production_type IN ('Solar', 'Wind Onshore', 'Wind Offshore')
