-- Actual load on a 15-minute grid, carried forward at most three grid rows.
WITH l AS (SELECT * FROM load_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, dataset ORDER BY update_time DESC, map_code, load_mw) = 1),
src AS (SELECT map_code, ts, avg(load_mw) AS load_mw FROM l WHERE dataset = 'actual' AND load_mw IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT m.map_code, TIMESTAMPTZ '2025-10-06 00:00:00+00' + to_minutes(k * 15) AS ts FROM (SELECT DISTINCT map_code FROM src) m, range(0, 6048) t(k)),
j AS (SELECT grid.map_code, grid.ts, src.ts AS st, src.load_mw FROM grid ASOF LEFT JOIN src ON src.map_code = grid.map_code AND src.ts <= grid.ts)
SELECT map_code, ts, CASE WHEN epoch(ts) - epoch(st) <= 2700 THEN load_mw END AS load_mw FROM j
