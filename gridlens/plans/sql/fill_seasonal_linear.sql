-- Short generation gaps filled by 0.7 previous-period + 0.3 linear, or whichever exists.
WITH cur AS (SELECT * FROM generation_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1),
s AS (SELECT map_code, production_type, ts, generation_mw FROM cur WHERE area_type_code = 'BZN'),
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
  FROM n JOIN st USING (map_code, production_type) WHERE n.n >= 3 AND st.step IS NOT NULL),
g AS (
  SELECT k.map_code, k.production_type, k.pos, k.t0 + to_seconds(k.pos * k.step) AS ts, s.ts IS NULL AS created_row, s.generation_mw
  FROM k LEFT JOIN s ON s.map_code = k.map_code AND s.production_type = k.production_type AND s.ts = k.t0 + to_seconds(k.pos * k.step)),
passthrough AS (
  SELECT s.map_code, s.production_type, s.ts, s.generation_mw, false AS created_row, false AS filled
  FROM s JOIN n USING (map_code, production_type) LEFT JOIN st USING (map_code, production_type) WHERE n.n < 3 OR st.step IS NULL),
isl AS (SELECT *, count(generation_mw) OVER (PARTITION BY map_code, production_type ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ig FROM g),
runs AS (
  SELECT *,
         count(*) FILTER (WHERE generation_mw IS NULL) OVER (PARTITION BY map_code, production_type, ig) AS glen,
         first_value(generation_mw) OVER (PARTITION BY map_code, production_type, ig ORDER BY ts) AS gl,
         first_value(epoch(ts)) OVER (PARTITION BY map_code, production_type, ig ORDER BY ts) AS gtl
  FROM isl),
anch AS (
  SELECT r.*, nx.generation_mw AS gr, epoch(nx.ts) AS gtr
  FROM runs r LEFT JOIN isl nx ON nx.map_code = r.map_code AND nx.production_type = r.production_type AND nx.ig = r.ig + 1 AND nx.generation_mw IS NOT NULL),
e AS (
  SELECT a.*, a.generation_mw IS NULL AND a.glen <= 24 AS elig,
         CASE WHEN a.ig > 0 AND a.gr IS NOT NULL THEN a.gl + (a.gr - a.gl) * (epoch(a.ts) - a.gtl) / (a.gtr - a.gtl) END AS lin,
         pv.generation_mw AS prev
  FROM anch a LEFT JOIN g pv ON pv.map_code = a.map_code AND pv.production_type = a.production_type AND pv.ts = a.ts - INTERVAL 24 HOUR),
b AS (SELECT *, CASE WHEN prev IS NOT NULL AND lin IS NOT NULL THEN 0.7 * prev + 0.3 * lin ELSE coalesce(prev, lin) END AS blend FROM e)
SELECT map_code, production_type, ts,
       CASE WHEN elig AND blend IS NOT NULL THEN blend ELSE generation_mw END AS generation_mw,
       created_row, coalesce(elig AND blend IS NOT NULL, false) AS filled
FROM b
UNION ALL SELECT * FROM passthrough
