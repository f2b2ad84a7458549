-- Hydro means by month and type, and pumped-storage series by UTC hour.
WITH g AS (SELECT * FROM generation_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1)
SELECT map_code, 'month' AS dimension, strftime(ts, '%Y-%m') AS bucket, production_type AS series, avg(generation_mw) AS mean_mw
FROM g WHERE production_type LIKE 'Hydro%' GROUP BY 1, 2, 3, 4
UNION ALL
SELECT map_code, 'hour', CAST(hour(ts) AS VARCHAR), s.series, avg(s.v)
FROM g, (VALUES ('pumped_generation'), ('pumping'), ('net')) t(series),
     LATERAL (SELECT t.series AS series,
                     CASE t.series WHEN 'pumped_generation' THEN generation_mw WHEN 'pumping' THEN -consumption_mw
                                   ELSE coalesce(generation_mw, 0) - coalesce(consumption_mw, 0) END AS v) s
WHERE production_type = 'Hydro Pumped Storage' GROUP BY 1, 2, 3, 4
