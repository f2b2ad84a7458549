-- Batch rows newer than the target's update watermark, tagged insert or update.
WITH t AS (SELECT * FROM price_rows WHERE update_time < TIMESTAMPTZ '2025-11-20 00:00:00+00' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, instance_code, area_code, area_type_code, map_code, price, currency, source_file) = 1),
b AS (SELECT * FROM price_rows WHERE NOT (update_time < TIMESTAMPTZ '2025-11-20 00:00:00+00') QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, instance_code, area_code, area_type_code, map_code, price, currency, source_file) = 1),
m AS (SELECT max(update_time) AS u, max(ts) AS tt FROM t)
SELECT b.*, CASE WHEN m.tt IS NULL OR b.ts > m.tt THEN 'insert' ELSE 'update' END AS change FROM b, m WHERE m.u IS NULL OR b.update_time > m.u
