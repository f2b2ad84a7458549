-- Feature table of the price model on a complete 15-minute grid per priced area.
WITH mi AS (WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
l AS (SELECT * FROM load_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, dataset ORDER BY update_time DESC, map_code, load_mw) = 1),
r AS (SELECT * FROM res_forecast_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, day_ahead_mw, intraday_mw, current_mw) = 1),
u AS (
  SELECT map_code, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, CASE WHEN sequence IS NULL OR trim(sequence) = '' OR sequence = '1' THEN price END AS p,
         CASE WHEN sequence = '2' THEN price END AS e, NULL::DOUBLE AS ld, NULL::DOUBLE AS s, NULL::DOUBLE AS w
  FROM cur WHERE area_type_code = 'BZN'
  UNION ALL SELECT map_code, to_timestamp(floor(epoch(ts) / 900) * 900), NULL, NULL, load_mw, NULL, NULL FROM l WHERE dataset = 'day_ahead'
  UNION ALL SELECT map_code, to_timestamp(floor(epoch(ts) / 900) * 900), NULL, NULL, NULL,
         CASE WHEN production_type = 'Solar' THEN coalesce(day_ahead_mw, current_mw) END,
         CASE WHEN production_type IN ('Wind Onshore', 'Wind Offshore') THEN coalesce(day_ahead_mw, current_mw) END
  FROM r WHERE production_type IN ('Solar', 'Wind Onshore', 'Wind Offshore'))
SELECT map_code, ts, avg(p) AS price, avg(e) AS early_price, avg(ld) AS load_mw, sum(s) AS solar_mw, sum(w) AS wind_mw
FROM u GROUP BY 1, 2),
priced AS (SELECT DISTINCT map_code FROM mi WHERE price IS NOT NULL),
grid AS (SELECT p.map_code, TIMESTAMPTZ '2025-10-06 00:00:00+00' + to_minutes(k * 15) AS ts FROM priced p, range(0, 6048) t(k)),
a0 AS (SELECT grid.*, CASE WHEN epoch(grid.ts) - epoch(s.ts) <= 2700 THEN s.price END AS c_price
       FROM grid ASOF LEFT JOIN (SELECT map_code, ts, price FROM mi WHERE price IS NOT NULL) s ON s.map_code = grid.map_code AND s.ts <= grid.ts),
a1 AS (SELECT a0.*, CASE WHEN epoch(a0.ts) - epoch(s.ts) <= 2700 THEN s.early_price END AS c_early_price
       FROM a0 ASOF LEFT JOIN (SELECT map_code, ts, early_price FROM mi WHERE early_price IS NOT NULL) s ON s.map_code = a0.map_code AND s.ts <= a0.ts),
a2 AS (SELECT a1.*, CASE WHEN epoch(a1.ts) - epoch(s.ts) <= 2700 THEN s.load_mw END AS c_load_mw
       FROM a1 ASOF LEFT JOIN (SELECT map_code, ts, load_mw FROM mi WHERE load_mw IS NOT NULL) s ON s.map_code = a1.map_code AND s.ts <= a1.ts),
a3 AS (SELECT a2.*, CASE WHEN epoch(a2.ts) - epoch(s.ts) <= 2700 THEN s.solar_mw END AS c_solar_mw
       FROM a2 ASOF LEFT JOIN (SELECT map_code, ts, solar_mw FROM mi WHERE solar_mw IS NOT NULL) s ON s.map_code = a2.map_code AND s.ts <= a2.ts),
a4 AS (SELECT a3.*, CASE WHEN epoch(a3.ts) - epoch(s.ts) <= 2700 THEN s.wind_mw END AS c_wind_mw
       FROM a3 ASOF LEFT JOIN (SELECT map_code, ts, wind_mw FROM mi WHERE wind_mw IS NOT NULL) s ON s.map_code = a3.map_code AND s.ts <= a3.ts),
lg AS (
  SELECT map_code, ts, c_price AS y, c_early_price AS early_price,
         lag(c_price, 96) OVER w AS price_lag_1d, lag(c_price, 192) OVER w AS price_lag_2d, lag(c_price, 672) OVER w AS price_lag_7d,
         c_load_mw AS cov_load_mw, c_solar_mw AS cov_solar_mw, c_wind_mw AS cov_wind_mw, timezone('Europe/Berlin', ts) AS lt
  FROM a4 WINDOW w AS (PARTITION BY map_code ORDER BY ts))
SELECT map_code, ts, y, early_price, price_lag_1d, price_lag_2d, price_lag_7d,
       (coalesce(price_lag_1d, 0) + coalesce(price_lag_2d, 0) + coalesce(price_lag_7d, 0))
         / nullif((price_lag_1d IS NOT NULL)::INT + (price_lag_2d IS NOT NULL)::INT + (price_lag_7d IS NOT NULL)::INT, 0) AS price_lag_mean,
       price_lag_1d - price_lag_7d AS price_lag_spread, cov_load_mw, cov_solar_mw, cov_wind_mw,
       sin(2 * pi() * (hour(lt) + minute(lt) / 60.0) / 24) AS hour_sin, cos(2 * pi() * (hour(lt) + minute(lt) / 60.0) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(lt) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(lt) - 1) / 7) AS dow_cos,
       CASE WHEN isodow(lt) - 1 >= 5 THEN 1.0 ELSE 0.0 END AS is_weekend, CAST(lt AS DATE) AS local_date
FROM lg
