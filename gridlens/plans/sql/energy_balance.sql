-- Hourly generation, trade and load per area with the unexplained rest and the production types that are silent.
WITH g AS (SELECT * FROM (SELECT * FROM generation_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1) WHERE area_type_code = 'BZN'),
l AS (SELECT * FROM (SELECT * FROM load_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, dataset ORDER BY update_time DESC, map_code, load_mw) = 1) WHERE area_type_code = 'BZN' AND dataset = 'actual'),
f AS (SELECT * FROM flow_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name ORDER BY update_time DESC, out_map_code, in_map_code, flow_mw) = 1),
gen AS (SELECT area_display_name AS a, date_trunc('hour', ts) AS h, avg(g) AS g, avg(c) AS c FROM (SELECT area_display_name, ts, sum(generation_mw) AS g, sum(consumption_mw) AS c FROM g GROUP BY 1, 2) GROUP BY 1, 2),
imp AS (SELECT a, date_trunc('hour', ts) AS h, avg(v) AS v FROM (SELECT in_area_name AS a, ts, sum(flow_mw) AS v FROM f GROUP BY 1, 2) GROUP BY 1, 2),
ex AS (SELECT a, date_trunc('hour', ts) AS h, avg(v) AS v FROM (SELECT out_area_name AS a, ts, sum(flow_mw) AS v FROM f GROUP BY 1, 2) GROUP BY 1, 2),
lo AS (SELECT area_display_name AS a, date_trunc('hour', ts) AS h, avg(load_mw) AS v FROM l GROUP BY 1, 2),
here AS (SELECT area_display_name AS a, date_trunc('hour', ts) AS h, count(DISTINCT production_type) AS n FROM g WHERE generation_mw IS NOT NULL GROUP BY 1, 2),
ever AS (SELECT area_display_name AS a, count(DISTINCT production_type) AS n FROM g WHERE generation_mw IS NOT NULL GROUP BY 1),
slots AS (SELECT a, h FROM gen WHERE g IS NOT NULL UNION SELECT a, h FROM lo WHERE v IS NOT NULL),
m AS (
  SELECT s.a AS area_display_name, s.h AS ts, gen.g AS generation_mw, gen.c AS consumption_mw, imp.v AS import_mw, ex.v AS export_mw, lo.v AS load_mw,
    coalesce(ever.n, 0) - coalesce(here.n, 0) AS missing_types
  FROM slots s LEFT JOIN gen USING (a, h) LEFT JOIN imp USING (a, h) LEFT JOIN ex USING (a, h) LEFT JOIN lo USING (a, h) LEFT JOIN here USING (a, h) LEFT JOIN ever USING (a)),
r AS (SELECT *, generation_mw + coalesce(import_mw, 0) - coalesce(consumption_mw, 0) - coalesce(export_mw, 0) - load_mw AS rest_mw FROM m)
SELECT area_display_name, ts, generation_mw, consumption_mw, import_mw, export_mw, load_mw, rest_mw, 100 * abs(rest_mw) / nullif(load_mw, 0) AS rest_pct, missing_types FROM r
