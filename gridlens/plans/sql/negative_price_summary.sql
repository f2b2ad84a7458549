-- Negative-price summary per area; the analysis day is a Europe/Berlin local date.
WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
p AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(price) AS price FROM cur WHERE area_type_code = 'BZN' AND (sequence IS NULL OR trim(sequence) = '' OR sequence = '1') GROUP BY 1, 2 HAVING count(price) > 0)
SELECT area_display_name,
       min(price) AS min_price,
       count(*) FILTER (WHERE price < 0) * 0.25 AS negative_hours,
       count(*) FILTER (WHERE price < 0 AND CAST(timezone('Europe/Berlin', ts) AS DATE) = DATE '2025-11-16') * 0.25 AS negative_hours_on_day,
       count(*) FILTER (WHERE price < 0) / count(*) AS negative_share,
       avg(price) FILTER (WHERE price < 0) AS mean_negative_price
FROM p GROUP BY 1
