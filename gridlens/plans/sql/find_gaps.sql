-- NULL runs of generation_mw on each series' regular grid (series with at least 3 rows).
WITH cur AS (SELECT * FROM generation_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1),
s AS (SELECT map_code, production_type, ts, generation_mw, consumption_mw FROM cur WHERE area_type_code = 'BZN'),
d AS (SELECT DISTINCT map_code, production_type, ts FROM s),
l AS (SELECT map_code, production_type, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY map_code, production_type ORDER BY ts)) AS diff FROM d),
st AS (
  SELECT map_code, production_type,
         CASE WHEN quantile_cont(diff, 0.5) FILTER (WHERE diff > 0) IS NULL THEN NULL
              ELSE greatest(round_even(quantile_cont(diff, 0.5) FILTER (WHERE diff > 0), 0), 1) END AS step
  FROM l GROUP BY 1, 2),
n AS (SELECT map_code, production_type, count(*) AS n, min(ts) AS t0, max(ts) AS t1 FROM s GROUP BY 1, 2),
k AS (
  SELECT n.map_code, n.production_type, n.t0, st.step,
         unnest(range(0, CAST(floor((epoch(n.t1) - epoch(n.t0)) / st.step) AS BIGINT) + 1)) AS pos
  FROM n JOIN st USING (map_code, production_type)
  WHERE n.n >= 3 AND st.step IS NOT NULL),
g AS (
  SELECT k.map_code, k.production_type, k.pos, k.t0 + to_seconds(k.pos * k.step) AS ts,
         s.ts IS NULL AS created_row, s.generation_mw, s.consumption_mw
  FROM k LEFT JOIN s ON s.map_code = k.map_code AND s.production_type = k.production_type
                    AND s.ts = k.t0 + to_seconds(k.pos * k.step)),
i AS (
  SELECT *, count(generation_mw) OVER (PARTITION BY map_code, production_type ORDER BY ts ROWS UNBOUNDED PRECEDING) AS island
  FROM g)
SELECT map_code, production_type, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS points,
       count(*) FILTER (WHERE created_row) AS created_points, count(*) <= 24 AS eligible
FROM i WHERE generation_mw IS NULL GROUP BY map_code, production_type, island
