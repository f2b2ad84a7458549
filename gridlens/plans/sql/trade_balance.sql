-- Hourly mean of per-source-time import and export sums per area; net position = import - export.
WITH f AS (SELECT * FROM flow_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name ORDER BY update_time DESC, out_map_code, in_map_code, flow_mw) = 1),
e AS (SELECT out_area_name AS area, ts, flow_mw, 'export' AS side FROM f UNION ALL SELECT in_area_name, ts, flow_mw, 'import' FROM f),
per_ts AS (
  SELECT area, ts, sum(flow_mw) FILTER (WHERE side = 'import') AS imp, sum(flow_mw) FILTER (WHERE side = 'export') AS exp,
         count(flow_mw) AS nn
  FROM e GROUP BY 1, 2),
p2 AS (SELECT area, ts, CASE WHEN nn > 0 THEN coalesce(imp, 0) END AS import_mw, CASE WHEN nn > 0 THEN coalesce(exp, 0) END AS export_mw FROM per_ts)
SELECT area, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS ts, avg(import_mw) AS import_mw, avg(export_mw) AS export_mw,
       avg(import_mw) - avg(export_mw) AS net_position_mw
FROM p2 GROUP BY 1, 2
