-- Before-and-after counts per series and value column of the linear fill.
WITH out AS (SELECT * FROM (WITH cur AS (SELECT * FROM generation_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1),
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
passthrough AS (
  SELECT s.map_code, s.production_type, s.ts, s.generation_mw, s.consumption_mw, false AS created_row, '' AS filled_columns
  FROM s JOIN n USING (map_code, production_type) LEFT JOIN st USING (map_code, production_type)
  WHERE n.n < 3 OR st.step IS NULL),
isl AS (
  SELECT *,
         count(generation_mw) OVER w AS ig,
         count(consumption_mw) OVER w AS ic
  FROM g WINDOW w AS (PARTITION BY map_code, production_type ORDER BY ts ROWS UNBOUNDED PRECEDING)),
anch AS (
  SELECT *,
         first_value(generation_mw) OVER (PARTITION BY map_code, production_type, ig ORDER BY ts) AS gl,
         first_value(epoch(ts)) OVER (PARTITION BY map_code, production_type, ig ORDER BY ts) AS gtl,
         count(*) FILTER (WHERE generation_mw IS NULL) OVER (PARTITION BY map_code, production_type, ig) AS glen,
         first_value(consumption_mw) OVER (PARTITION BY map_code, production_type, ic ORDER BY ts) AS cl,
         first_value(epoch(ts)) OVER (PARTITION BY map_code, production_type, ic ORDER BY ts) AS ctl,
         count(*) FILTER (WHERE consumption_mw IS NULL) OVER (PARTITION BY map_code, production_type, ic) AS clen
  FROM isl),
nxt AS (
  SELECT a.*,
         (SELECT b.generation_mw FROM isl b WHERE b.map_code = a.map_code AND b.production_type = a.production_type AND b.ig = a.ig + 1 AND b.generation_mw IS NOT NULL) AS gr,
         (SELECT epoch(b.ts) FROM isl b WHERE b.map_code = a.map_code AND b.production_type = a.production_type AND b.ig = a.ig + 1 AND b.generation_mw IS NOT NULL) AS gtr,
         (SELECT b.consumption_mw FROM isl b WHERE b.map_code = a.map_code AND b.production_type = a.production_type AND b.ic = a.ic + 1 AND b.consumption_mw IS NOT NULL) AS cr,
         (SELECT epoch(b.ts) FROM isl b WHERE b.map_code = a.map_code AND b.production_type = a.production_type AND b.ic = a.ic + 1 AND b.consumption_mw IS NOT NULL) AS ctr
  FROM anch a),
f AS (
  SELECT *,
         generation_mw IS NULL AND ig > 0 AND gr IS NOT NULL AND glen <= 24 AS gfill,
         consumption_mw IS NULL AND ic > 0 AND cr IS NOT NULL AND clen <= 24 AS cfill
  FROM nxt)
SELECT map_code, production_type, ts,
       CASE WHEN gfill THEN gl + (gr - gl) * (epoch(ts) - gtl) / (gtr - gtl) ELSE generation_mw END AS generation_mw,
       CASE WHEN cfill THEN cl + (cr - cl) * (epoch(ts) - ctl) / (ctr - ctl) ELSE consumption_mw END AS consumption_mw,
       created_row,
       concat_ws(',', CASE WHEN gfill THEN 'generation_mw' END, CASE WHEN cfill THEN 'consumption_mw' END) AS filled_columns,
       'linear' AS method, 'r1' AS run_id, TIMESTAMPTZ '2025-12-08 00:00:00+00' AS filled_at
FROM f
UNION ALL
SELECT map_code, production_type, ts, generation_mw, consumption_mw, created_row, filled_columns,
       'linear', 'r1', TIMESTAMPTZ '2025-12-08 00:00:00+00'
FROM passthrough)),
src AS (SELECT map_code, production_type, count(*) AS n FROM (SELECT * FROM generation_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1) GROUP BY 1, 2),
per AS (
  SELECT map_code, production_type, count(*) AS rows, count(*) FILTER (WHERE created_row) AS created, min(ts) AS start_time, max(ts) AS end_time,
         count(*) FILTER (WHERE generation_mw IS NULL) AS g_after, count(*) FILTER (WHERE filled_columns LIKE '%generation_mw%') AS g_filled,
         count(*) FILTER (WHERE consumption_mw IS NULL) AS c_after, count(*) FILTER (WHERE filled_columns LIKE '%consumption_mw%') AS c_filled
  FROM out GROUP BY 1, 2),
st AS (SELECT map_code, production_type, count(DISTINCT ts) AS distinct_times FROM (SELECT * FROM generation_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1) GROUP BY 1, 2),
j AS (SELECT per.*, src.n, st.distinct_times FROM per JOIN src USING (map_code, production_type) JOIN st USING (map_code, production_type))
SELECT v.value_column, 'map_code=' || coalesce(map_code, '<null>') || '|production_type=' || coalesce(production_type, '<null>') AS group_key,
       n AS source_rows, rows AS output_rows, rows AS expected_rows, created AS created_gap_rows,
       v.missing_after + v.filled AS missing_before, v.missing_after, v.filled AS filled_values, start_time, end_time,
       CASE WHEN n >= 3 AND distinct_times >= 2 THEN 'ok' ELSE 'skipped_insufficient_points' END AS status
FROM j, LATERAL (SELECT 'generation_mw' AS value_column, g_after AS missing_after, g_filled AS filled
                 UNION ALL SELECT 'consumption_mw', c_after, c_filled) v
