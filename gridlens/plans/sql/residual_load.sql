-- Hourly residual load per area with trade and floored forms.
WITH g AS (SELECT * FROM generation_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1),
l AS (SELECT * FROM load_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, dataset ORDER BY update_time DESC, map_code, load_mw) = 1),
f AS (SELECT * FROM flow_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name ORDER BY update_time DESC, out_map_code, in_map_code, flow_mw) = 1),
load_ts AS (SELECT area_display_name, ts, sum(load_mw) AS load_mw FROM l WHERE dataset = 'actual' GROUP BY 1, 2),
load_h AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS ts, avg(load_mw) AS load_mw FROM load_ts GROUP BY 1, 2),
gen_ts AS (
  SELECT area_display_name, ts, sum(generation_mw) FILTER (WHERE production_type = 'Solar') AS solar_mw,
         sum(generation_mw) FILTER (WHERE production_type IN ('Wind Onshore', 'Wind Offshore')) AS wind_mw
  FROM g WHERE production_type IN ('Solar', 'Wind Onshore', 'Wind Offshore') GROUP BY 1, 2),
gen_h AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS ts, avg(solar_mw) AS solar_mw, avg(wind_mw) AS wind_mw FROM gen_ts GROUP BY 1, 2),
fe AS (SELECT out_area_name AS area, ts, flow_mw, 'export' AS side FROM f UNION ALL SELECT in_area_name, ts, flow_mw, 'import' FROM f),
f_ts AS (
  SELECT area, ts, sum(flow_mw) FILTER (WHERE side = 'export') AS e, sum(flow_mw) FILTER (WHERE side = 'import') AS i, count(flow_mw) AS nn
  FROM fe GROUP BY 1, 2),
f_ts2 AS (SELECT area AS area_display_name, ts, e AS export_mw, i AS import_mw FROM f_ts),
f_h AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS ts, avg(export_mw) AS export_mw, avg(import_mw) AS import_mw FROM f_ts2 GROUP BY 1, 2),
j AS (
  SELECT load_h.area_display_name, load_h.ts, load_mw, solar_mw, wind_mw, export_mw, import_mw,
         load_mw - coalesce(solar_mw, 0) - coalesce(wind_mw, 0) AS residual_load_mw
  FROM load_h LEFT JOIN gen_h USING (area_display_name, ts) LEFT JOIN f_h USING (area_display_name, ts)
  WHERE load_mw IS NOT NULL)
SELECT *, residual_load_mw + coalesce(export_mw, 0) - coalesce(import_mw, 0) AS residual_with_trade_mw,
       greatest(residual_load_mw, 0) AS residual_floor_mw
FROM j
