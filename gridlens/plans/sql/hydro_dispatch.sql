-- Hourly hydro output by type and pumping against residual load per map code.
WITH g AS (SELECT * FROM generation_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1),
l AS (SELECT * FROM load_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, dataset ORDER BY update_time DESC, map_code, load_mw) = 1),
gt AS (
  SELECT map_code, ts,
         sum(generation_mw) FILTER (WHERE production_type = 'Hydro Run-of-river and poundage') AS ror,
         sum(generation_mw) FILTER (WHERE production_type = 'Hydro Water Reservoir') AS res,
         sum(generation_mw) FILTER (WHERE production_type = 'Hydro Pumped Storage') AS pg,
         sum(-consumption_mw) FILTER (WHERE production_type = 'Hydro Pumped Storage') AS pc,
         count(*) FILTER (WHERE production_type LIKE 'Hydro%') AS nh,
         sum(generation_mw) FILTER (WHERE production_type = 'Solar') AS solar,
         sum(generation_mw) FILTER (WHERE production_type IN ('Wind Onshore', 'Wind Offshore')) AS wind
  FROM g GROUP BY 1, 2),
hy AS (SELECT map_code, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS ts, avg(ror) AS ror_mw, avg(res) AS reservoir_mw, avg(pg) AS pumped_generation_mw, avg(pc) AS pumping_mw FROM gt WHERE nh > 0 GROUP BY 1, 2),
lt AS (SELECT map_code, ts, sum(load_mw) AS load_mw FROM l WHERE dataset = 'actual' GROUP BY 1, 2),
lh AS (SELECT map_code, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS ts, avg(load_mw) AS load_mw FROM lt GROUP BY 1, 2),
gh AS (SELECT map_code, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS ts, avg(solar) AS solar, avg(wind) AS wind FROM gt GROUP BY 1, 2),
rl AS (SELECT lh.map_code, lh.ts, load_mw - coalesce(solar, 0) - coalesce(wind, 0) AS residual_load_mw FROM lh LEFT JOIN gh USING (map_code, ts) WHERE load_mw IS NOT NULL)
SELECT hy.*, rl.residual_load_mw FROM hy LEFT JOIN rl USING (map_code, ts)
