-- Actual load and solar overlaid by day-ahead load and solar forecasts.
WITH l AS (SELECT * FROM load_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, dataset ORDER BY update_time DESC, map_code, load_mw) = 1),
g AS (SELECT * FROM generation_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1),
r AS (SELECT * FROM res_forecast_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, day_ahead_mw, intraday_mw, current_mw) = 1),
f1 AS (SELECT map_code, ts, max(load_mw) AS load_mw, max(solar_mw) AS solar_mw FROM (
         SELECT map_code, ts, avg(load_mw) AS load_mw, NULL::DOUBLE AS solar_mw FROM l WHERE dataset = 'actual' GROUP BY 1, 2
         UNION ALL SELECT map_code, ts, NULL, avg(generation_mw) FROM g WHERE production_type = 'Solar' GROUP BY 1, 2) GROUP BY 1, 2),
f2 AS (SELECT map_code, ts, max(load_mw) AS load_mw, max(solar_mw) AS solar_mw FROM (
         SELECT map_code, ts, avg(load_mw) AS load_mw, NULL::DOUBLE AS solar_mw FROM l WHERE dataset = 'day_ahead' GROUP BY 1, 2
         UNION ALL SELECT map_code, ts, NULL, avg(day_ahead_mw) FROM r WHERE production_type = 'Solar' GROUP BY 1, 2) GROUP BY 1, 2)
SELECT map_code, ts, coalesce(f2.load_mw, f1.load_mw) AS load_mw, coalesce(f2.solar_mw, f1.solar_mw) AS solar_mw
FROM f1 FULL OUTER JOIN f2 USING (map_code, ts)
