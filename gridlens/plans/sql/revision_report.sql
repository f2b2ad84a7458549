-- Revisions per feed and area: how many keys, how far their values moved and how late.
WITH versions AS (
  SELECT 'load_rows' AS feed, any_value(area_display_name) AS area, update_time, max(load_mw) FILTER (NOT isnan(load_mw)) AS v, hash(ts, resolution_code, area_display_name, area_type_code, dataset) AS k FROM load_rows GROUP BY ts, resolution_code, area_display_name, area_type_code, dataset, update_time
  UNION ALL
  SELECT 'generation_rows' AS feed, any_value(area_display_name) AS area, update_time, max(generation_mw) FILTER (NOT isnan(generation_mw)) AS v, hash(ts, resolution_code, area_display_name, area_type_code, production_type) AS k FROM generation_rows GROUP BY ts, resolution_code, area_display_name, area_type_code, production_type, update_time
  UNION ALL
  SELECT 'unit_generation' AS feed, any_value(area_display_name) AS area, update_time, max(generation_mw) FILTER (NOT isnan(generation_mw)) AS v, hash(ts, unit_code) AS k FROM unit_generation GROUP BY ts, unit_code, update_time
  UNION ALL
  SELECT 'res_forecast_rows' AS feed, any_value(area_display_name) AS area, update_time, max(day_ahead_mw) FILTER (NOT isnan(day_ahead_mw)) AS v, hash(ts, resolution_code, area_display_name, area_type_code, production_type) AS k FROM res_forecast_rows GROUP BY ts, resolution_code, area_display_name, area_type_code, production_type, update_time
  UNION ALL
  SELECT 'price_rows' AS feed, any_value(area_display_name) AS area, update_time, max(price) FILTER (NOT isnan(price)) AS v, hash(ts, resolution_code, area_display_name, contract_type, sequence) AS k FROM price_rows GROUP BY ts, resolution_code, area_display_name, contract_type, sequence, update_time
  UNION ALL
  SELECT 'flow_rows' AS feed, any_value(out_area_name || ' -> ' || in_area_name) AS area, update_time, max(flow_mw) FILTER (NOT isnan(flow_mw)) AS v, hash(ts, resolution_code, out_area_name, in_area_name) AS k FROM flow_rows GROUP BY ts, resolution_code, out_area_name, in_area_name, update_time
  UNION ALL
  SELECT 'capacity_rows' AS feed, any_value(out_area_name || ' -> ' || in_area_name) AS area, update_time, max(capacity_mw) FILTER (NOT isnan(capacity_mw)) AS v, hash(ts, resolution_code, out_area_name, in_area_name, contract_type) AS k FROM capacity_rows GROUP BY ts, resolution_code, out_area_name, in_area_name, contract_type, update_time),
keys AS (
  SELECT feed, area, count(*) > 1 AS revised, first(v ORDER BY update_time) AS a, last(v ORDER BY update_time) AS b,
    date_diff('microsecond', min(update_time), max(update_time)) / 3.6e9 AS lag
  FROM versions GROUP BY feed, area, k)
SELECT feed, area, count(*) AS keys, count(*) FILTER (revised) AS revised, count(*) FILTER (revised AND a IS NOT NULL AND b IS NULL) AS withdrawn,
  avg(abs(b - a)) FILTER (revised) AS mean_abs_change, max(abs(b - a)) FILTER (revised) AS max_abs_change,
  avg(lag) FILTER (revised) AS mean_lag_hours, max(lag) FILTER (revised) AS max_lag_hours
FROM keys GROUP BY feed, area
