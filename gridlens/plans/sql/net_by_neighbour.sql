-- Mean import and export per home map code and foreign neighbour.
WITH f AS (SELECT * FROM flow_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name ORDER BY update_time DESC, out_map_code, in_map_code, flow_mw) = 1),
e AS (
  SELECT in_map_code AS home, out_map_code AS nb, flow_mw, 'import' AS side FROM f
  UNION ALL SELECT out_map_code, in_map_code, flow_mw, 'export' FROM f)
SELECT home AS home_map_code, nb AS neighbour_map_code,
       avg(flow_mw) FILTER (WHERE side = 'import') AS mean_import_mw, avg(flow_mw) FILTER (WHERE side = 'export') AS mean_export_mw,
       coalesce(avg(flow_mw) FILTER (WHERE side = 'import'), 0) - coalesce(avg(flow_mw) FILTER (WHERE side = 'export'), 0) AS net_import_mw
FROM e WHERE substr(home, 1, 2) <> substr(nb, 1, 2) GROUP BY 1, 2
