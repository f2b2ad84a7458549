-- Change in mean import, export and net export between two UTC days.
WITH f AS (SELECT * FROM flow_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name ORDER BY update_time DESC, out_map_code, in_map_code, flow_mw) = 1),
e AS (
  SELECT in_area_name AS area, out_area_name AS neighbour, CAST(ts AS DATE) AS d, flow_mw, 'import' AS side FROM f
  UNION ALL SELECT out_area_name, in_area_name, CAST(ts AS DATE), flow_mw, 'export' FROM f),
a AS (
  SELECT area, neighbour,
         coalesce(avg(flow_mw) FILTER (WHERE d = DATE '2025-11-15' AND side = 'import'), 0) AS ia,
         coalesce(avg(flow_mw) FILTER (WHERE d = DATE '2025-11-15' AND side = 'export'), 0) AS ea,
         coalesce(avg(flow_mw) FILTER (WHERE d = DATE '2025-11-16' AND side = 'import'), 0) AS ib,
         coalesce(avg(flow_mw) FILTER (WHERE d = DATE '2025-11-16' AND side = 'export'), 0) AS eb
  FROM e WHERE d IN (DATE '2025-11-15', DATE '2025-11-16') GROUP BY 1, 2)
SELECT area, neighbour, ib - ia AS delta_import_mw, eb - ea AS delta_export_mw, (eb - ib) - (ea - ia) AS delta_net_export_mw FROM a
