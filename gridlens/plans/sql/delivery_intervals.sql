-- Delivery end of every current price row: next start, else the median step, else one hour.
WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
w AS (
  SELECT resolution_code, area_display_name, contract_type, sequence, ts, price,
         lead(ts) OVER s AS nxt, epoch_us(ts) - epoch_us(lag(ts) OVER s) AS d
  FROM cur WINDOW s AS (PARTITION BY resolution_code, area_display_name, contract_type, sequence ORDER BY ts)),
m AS (SELECT *, quantile_cont(d, 0.5) FILTER (WHERE d > 0) OVER (PARTITION BY resolution_code, area_display_name, contract_type, sequence) AS med FROM w)
SELECT resolution_code, area_display_name, contract_type, sequence, ts AS start,
       coalesce(nxt, make_timestamptz(epoch_us(ts) + CAST(coalesce(med, 3600000000) AS BIGINT))) AS "end", price
FROM m
