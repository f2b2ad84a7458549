-- Main and early auction coverage of the forecast window per area.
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
FROM u GROUP BY 1, 2
),
areas AS (SELECT DISTINCT map_code FROM (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1) WHERE area_type_code = 'BZN'),
cnt AS (SELECT map_code, count(price) AS main_slots, count(early_price) AS early_slots FROM mi
        WHERE ts >= TIMESTAMPTZ '2025-10-06 00:00:00+00' AND ts < TIMESTAMPTZ '2025-12-08 00:00:00+00' GROUP BY 1)
SELECT map_code, coalesce(main_slots, 0) AS main_slots, coalesce(early_slots, 0) AS early_slots,
       coalesce(main_slots, 0) / 6048.0 AS main_coverage, coalesce(early_slots, 0) / 6048.0 AS early_coverage,
       coalesce(main_slots, 0) / 6048.0 >= 0.85 AS main_enough, coalesce(early_slots, 0) / 6048.0 >= 0.85 AS early_enough,
       coalesce(main_slots, 0) / 6048.0 >= 0.85 AND coalesce(early_slots, 0) / 6048.0 >= 0.85 AS ready
FROM areas LEFT JOIN cnt USING (map_code)
