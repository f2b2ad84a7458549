-- Share of each area's generation per production type and month that the unit-level feed explains.
WITH u AS (SELECT * FROM unit_generation QUALIFY row_number() OVER (PARTITION BY ts, unit_code ORDER BY update_time DESC, map_code, production_type, generation_mw) = 1),
g AS (SELECT * FROM (SELECT * FROM generation_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1) WHERE area_type_code = 'BZN'),
uh AS (SELECT unit_code, map_code, production_type, date_trunc('hour', ts) AS h, avg(generation_mw) AS v FROM u WHERE generation_mw IS NOT NULL GROUP BY ALL),
us AS (SELECT map_code, production_type, h, sum(v) AS v FROM uh GROUP BY ALL),
ah AS (SELECT map_code, production_type, date_trunc('hour', ts) AS h, avg(generation_mw) AS v FROM g WHERE generation_mw IS NOT NULL GROUP BY ALL),
hours AS (SELECT map_code, production_type, h, us.v AS unit_v, ah.v AS area_v FROM us FULL JOIN ah USING (map_code, production_type, h)),
seen AS (SELECT map_code, production_type, date_trunc('month', h) AS m, count(DISTINCT unit_code) AS units FROM uh SEMI JOIN ah USING (map_code, production_type, h) GROUP BY ALL),
months AS (
  SELECT map_code, production_type, date_trunc('month', h) AS m, count(unit_v + area_v) AS hours, sum(unit_v) FILTER (area_v IS NOT NULL) AS unit_mwh, sum(area_v) FILTER (unit_v IS NOT NULL) AS area_mwh
  FROM hours GROUP BY ALL)
SELECT map_code, production_type, CAST(m AS DATE) AS month, hours, coalesce(units, 0) AS units, unit_mwh, area_mwh, 100 * unit_mwh / nullif(area_mwh, 0) AS covered_pct
FROM months LEFT JOIN seen USING (map_code, production_type, m)
