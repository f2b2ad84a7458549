-- Row counts and timestamp ranges of the stored tables with an overall row.
WITH p AS (
  SELECT 'unit_generation' AS table_name, 'ts' AS column_name, count(*) AS rows, count(ts) AS non_null, min(ts) AS min_time, max(ts) AS max_time, true AS first_col FROM unit_generation
  UNION ALL SELECT 'unit_generation' AS table_name, 'update_time' AS column_name, count(*) AS rows, count(update_time) AS non_null, min(update_time) AS min_time, max(update_time) AS max_time, false AS first_col FROM unit_generation
  UNION ALL SELECT 'price_rows' AS table_name, 'ts' AS column_name, count(*) AS rows, count(ts) AS non_null, min(ts) AS min_time, max(ts) AS max_time, true AS first_col FROM price_rows
  UNION ALL SELECT 'price_rows' AS table_name, 'update_time' AS column_name, count(*) AS rows, count(update_time) AS non_null, min(update_time) AS min_time, max(update_time) AS max_time, false AS first_col FROM price_rows
  UNION ALL SELECT 'load_rows' AS table_name, 'ts' AS column_name, count(*) AS rows, count(ts) AS non_null, min(ts) AS min_time, max(ts) AS max_time, true AS first_col FROM load_rows
  UNION ALL SELECT 'load_rows' AS table_name, 'update_time' AS column_name, count(*) AS rows, count(update_time) AS non_null, min(update_time) AS min_time, max(update_time) AS max_time, false AS first_col FROM load_rows
  UNION ALL SELECT 'generation_rows' AS table_name, 'ts' AS column_name, count(*) AS rows, count(ts) AS non_null, min(ts) AS min_time, max(ts) AS max_time, true AS first_col FROM generation_rows
  UNION ALL SELECT 'generation_rows' AS table_name, 'update_time' AS column_name, count(*) AS rows, count(update_time) AS non_null, min(update_time) AS min_time, max(update_time) AS max_time, false AS first_col FROM generation_rows
  UNION ALL SELECT 'res_forecast_rows' AS table_name, 'ts' AS column_name, count(*) AS rows, count(ts) AS non_null, min(ts) AS min_time, max(ts) AS max_time, true AS first_col FROM res_forecast_rows
  UNION ALL SELECT 'res_forecast_rows' AS table_name, 'update_time' AS column_name, count(*) AS rows, count(update_time) AS non_null, min(update_time) AS min_time, max(update_time) AS max_time, false AS first_col FROM res_forecast_rows
  UNION ALL SELECT 'flow_rows' AS table_name, 'ts' AS column_name, count(*) AS rows, count(ts) AS non_null, min(ts) AS min_time, max(ts) AS max_time, true AS first_col FROM flow_rows
  UNION ALL SELECT 'flow_rows' AS table_name, 'update_time' AS column_name, count(*) AS rows, count(update_time) AS non_null, min(update_time) AS min_time, max(update_time) AS max_time, false AS first_col FROM flow_rows
  UNION ALL SELECT 'capacity_rows' AS table_name, 'ts' AS column_name, count(*) AS rows, count(ts) AS non_null, min(ts) AS min_time, max(ts) AS max_time, true AS first_col FROM capacity_rows
  UNION ALL SELECT 'capacity_rows' AS table_name, 'update_time' AS column_name, count(*) AS rows, count(update_time) AS non_null, min(update_time) AS min_time, max(update_time) AS max_time, false AS first_col FROM capacity_rows
  UNION ALL SELECT 'outage_rows' AS table_name, 'start_outage' AS column_name, count(*) AS rows, count(start_outage) AS non_null, min(start_outage) AS min_time, max(start_outage) AS max_time, true AS first_col FROM outage_rows
  UNION ALL SELECT 'outage_rows' AS table_name, 'end_outage' AS column_name, count(*) AS rows, count(end_outage) AS non_null, min(end_outage) AS min_time, max(end_outage) AS max_time, false AS first_col FROM outage_rows
  UNION ALL SELECT 'outage_rows' AS table_name, 'start_series' AS column_name, count(*) AS rows, count(start_series) AS non_null, min(start_series) AS min_time, max(start_series) AS max_time, false AS first_col FROM outage_rows
  UNION ALL SELECT 'outage_rows' AS table_name, 'end_series' AS column_name, count(*) AS rows, count(end_series) AS non_null, min(end_series) AS min_time, max(end_series) AS max_time, false AS first_col FROM outage_rows
  UNION ALL SELECT 'outage_rows' AS table_name, 'publication_time' AS column_name, count(*) AS rows, count(publication_time) AS non_null, min(publication_time) AS min_time, max(publication_time) AS max_time, false AS first_col FROM outage_rows
  UNION ALL SELECT 'outage_rows' AS table_name, 'update_time' AS column_name, count(*) AS rows, count(update_time) AS non_null, min(update_time) AS min_time, max(update_time) AS max_time, false AS first_col FROM outage_rows
  UNION ALL SELECT 'weather_rows' AS table_name, 'retrieved_at' AS column_name, count(*) AS rows, count(retrieved_at) AS non_null, min(retrieved_at) AS min_time, max(retrieved_at) AS max_time, true AS first_col FROM weather_rows
  UNION ALL SELECT 'weather_rows' AS table_name, 'forecast_time' AS column_name, count(*) AS rows, count(forecast_time) AS non_null, min(forecast_time) AS min_time, max(forecast_time) AS max_time, false AS first_col FROM weather_rows)
SELECT table_name, column_name, rows, non_null, min_time, max_time FROM p
UNION ALL SELECT '__all__', '__all__', sum(rows) FILTER (WHERE first_col), sum(non_null), min(min_time), max(max_time) FROM p
