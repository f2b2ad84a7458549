-- Per area and Europe/Berlin local day of the market context.
WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
p AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(price) AS price FROM cur WHERE area_type_code = 'BZN' AND (sequence IS NULL OR trim(sequence) = '' OR sequence = '1') GROUP BY 1, 2 HAVING count(price) > 0),
g AS (SELECT * FROM generation_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1),
l AS (SELECT * FROM load_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, dataset ORDER BY update_time DESC, map_code, load_mw) = 1),
f AS (SELECT * FROM flow_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name ORDER BY update_time DESC, out_map_code, in_map_code, flow_mw) = 1),
load_ts AS (SELECT area_display_name, ts, sum(load_mw) AS load_mw FROM l WHERE dataset = 'actual' GROUP BY 1, 2),
load_s AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(load_mw) AS load_mw FROM load_ts GROUP BY 1, 2),
gen_ts AS (
  SELECT area_display_name, ts,
         sum(generation_mw) FILTER (WHERE production_type = 'Solar') AS solar_mw,
         sum(generation_mw) FILTER (WHERE production_type IN ('Wind Onshore', 'Wind Offshore')) AS wind_mw,
         sum(coalesce(generation_mw, 0) - coalesce(consumption_mw, 0)) FILTER (WHERE production_type IN ('Hydro Pumped Storage', 'Energy storage')) AS storage_net_mw
  FROM g WHERE production_type IN ('Solar', 'Wind Onshore', 'Wind Offshore', 'Hydro Pumped Storage', 'Energy storage') GROUP BY 1, 2),
gen_s AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(solar_mw) AS solar_mw, avg(wind_mw) AS wind_mw, avg(storage_net_mw) AS storage_net_mw FROM gen_ts GROUP BY 1, 2),
fe AS (SELECT out_area_name AS area, ts, flow_mw, 'export' AS side FROM f UNION ALL SELECT in_area_name, ts, flow_mw, 'import' FROM f),
f_ts AS (
  SELECT area, ts, sum(flow_mw) FILTER (WHERE side = 'export') AS e, sum(flow_mw) FILTER (WHERE side = 'import') AS i, count(flow_mw) AS nn
  FROM fe GROUP BY 1, 2),
f_ts2 AS (SELECT area AS area_display_name, ts, CASE WHEN nn > 0 THEN coalesce(e, 0) END AS export_mw, CASE WHEN nn > 0 THEN coalesce(i, 0) END AS import_mw FROM f_ts),
f_s AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(export_mw - import_mw) AS net_export_mw FROM f_ts2 GROUP BY 1, 2),
ctx AS (
  SELECT p.area_display_name, p.ts, p.price, load_s.load_mw, gen_s.solar_mw, gen_s.wind_mw,
         load_s.load_mw - coalesce(gen_s.solar_mw, 0) - coalesce(gen_s.wind_mw, 0) AS residual_load_mw,
         gen_s.storage_net_mw, f_s.net_export_mw
  FROM p LEFT JOIN load_s USING (area_display_name, ts) LEFT JOIN gen_s USING (area_display_name, ts) LEFT JOIN f_s USING (area_display_name, ts))
SELECT area_display_name, CAST(timezone('Europe/Berlin', ts) AS DATE) AS local_date, count(*) * 0.25 AS hours,
       count(*) FILTER (WHERE price < 0) * 0.25 AS negative_hours, min(price) AS min_price, avg(price) AS mean_price,
       avg(load_mw) AS mean_load_mw, avg(coalesce(solar_mw, 0) + coalesce(wind_mw, 0)) AS mean_renewables_mw,
       avg(residual_load_mw) AS mean_residual_load_mw, avg(net_export_mw) AS mean_net_export_mw
FROM ctx GROUP BY 1, 2
