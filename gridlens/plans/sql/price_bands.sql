-- Hours and mean price per left-closed band with edges -100, -50, 0, 25, 50.
WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
p AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(price) AS price FROM cur WHERE area_type_code = 'BZN' AND (sequence IS NULL OR trim(sequence) = '' OR sequence = '1') GROUP BY 1, 2 HAVING count(price) > 0),
b AS (
  SELECT area_display_name, price,
         CASE WHEN price >= 50 THEN 50 WHEN price >= 25 THEN 25 WHEN price >= 0 THEN 0
              WHEN price >= -50 THEN -50 WHEN price >= -100 THEN -100 END::DOUBLE AS band_lower,
         CASE WHEN price < -100 THEN -100 WHEN price < -50 THEN -50 WHEN price < 0 THEN 0
              WHEN price < 25 THEN 25 WHEN price < 50 THEN 50 END::DOUBLE AS band_upper
  FROM p)
SELECT area_display_name, band_lower, band_upper, count(*) * 0.25 AS hours, avg(price) AS mean_price
FROM b GROUP BY 1, 2, 3
