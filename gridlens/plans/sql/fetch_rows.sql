-- Stored main-auction price rows of one area in a time range.
SELECT ts, sequence, price, update_time FROM price_rows
WHERE map_code = 'DE_LU' AND sequence = '1' AND ts >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-11-03 00:00:00+00'
