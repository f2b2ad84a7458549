-- Early-auction price plus quantiles of the last 56 x 96 main-minus-early spreads before the target day.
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
areas AS (SELECT DISTINCT map_code FROM mi WHERE early_price IS NOT NULL),
hist AS (SELECT map_code, price - early_price AS spread FROM mi
         WHERE price IS NOT NULL AND early_price IS NOT NULL AND ts < TIMESTAMPTZ '2025-12-06 23:00:00+00'
         QUALIFY row_number() OVER (PARTITION BY map_code ORDER BY ts DESC) <= 5376),
q AS (SELECT map_code, quantile_cont(spread, [0.1, 0.25, 0.5, 0.75, 0.9]) AS qs FROM hist GROUP BY 1),
slots AS (SELECT a.map_code, TIMESTAMPTZ '2025-12-06 23:00:00+00' + to_minutes(k * 15) AS ts FROM areas a, range(0, 96) t(k)),
j AS (SELECT slots.map_code, slots.ts, mi.early_price AS point, q.qs FROM slots LEFT JOIN mi USING (map_code, ts) LEFT JOIN q USING (map_code))
SELECT map_code, ts, qv.q AS quantile, point, point + coalesce(qs[qv.i], 0) AS value
FROM j, (VALUES (1, 0.1), (2, 0.25), (3, 0.5), (4, 0.75), (5, 0.9)) qv(i, q)
