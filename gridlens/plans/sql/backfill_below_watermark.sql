-- Current table over price rows no newer than the target's watermark.
WITH t AS (SELECT * FROM price_rows WHERE ts < TIMESTAMPTZ '2025-11-01 00:00:00+00' AND update_time < TIMESTAMPTZ '2025-11-10 00:00:00+00' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, instance_code, area_code, area_type_code, map_code, price, currency, source_file) = 1),
w AS (SELECT max(update_time) AS w FROM t)
SELECT * FROM price_rows WHERE update_time <= (SELECT w FROM w) QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, instance_code, area_code, area_type_code, map_code, price, currency, source_file) = 1
