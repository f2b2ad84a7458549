-- Areas with both generation and price rows since 2025-11-01.
SELECT DISTINCT area_display_name FROM generation_rows
WHERE ts >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND area_display_name IN (SELECT area_display_name FROM price_rows WHERE ts >= TIMESTAMPTZ '2025-11-01 00:00:00+00')
