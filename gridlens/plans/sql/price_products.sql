-- Slot statistics per area and price product.
WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
s AS (
  SELECT area_display_name,
         CASE WHEN sequence IS NULL OR trim(sequence) = '' OR sequence = '1' THEN 'main' WHEN sequence = '2' THEN 'early'
              WHEN sequence = '3' THEN 'intraday' ELSE 'sequence ' || sequence END AS product,
         to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(price) AS price
  FROM cur WHERE area_type_code = 'BZN' GROUP BY 1, 2, 3 HAVING count(price) > 0)
SELECT area_display_name, product, count(*) AS slots, min(ts) AS first_ts, max(ts) AS last_ts,
       min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM s GROUP BY 1, 2
