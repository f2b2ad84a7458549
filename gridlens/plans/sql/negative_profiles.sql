-- Negative hours, mean and minimum price by UTC month, hour and ISO weekday.
WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
p AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(price) AS price FROM cur WHERE area_type_code = 'BZN' AND (sequence IS NULL OR trim(sequence) = '' OR sequence = '1') GROUP BY 1, 2 HAVING count(price) > 0),
n AS (SELECT * FROM p WHERE price < 0),
d AS (
  SELECT area_display_name, 'month' AS dimension, strftime(date_trunc('month', ts), '%Y-%m-01') AS bucket, price FROM n
  UNION ALL SELECT area_display_name, 'hour', CAST(hour(ts) AS VARCHAR), price FROM n
  UNION ALL SELECT area_display_name, 'weekday', CAST(isodow(ts) AS VARCHAR), price FROM n)
SELECT area_display_name, dimension, bucket, count(*) * 0.25 AS negative_hours, avg(price) AS mean_negative_price, min(price) AS min_price
FROM d GROUP BY 1, 2, 3
