-- Target rows of other files plus a fresh read of one file.
WITH t AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, instance_code, area_code, area_type_code, map_code, price, currency, source_file) = 1),
fr AS (SELECT * FROM price_rows WHERE source_file = 'EnergyPrices_2025_11.csv' AND update_time < TIMESTAMPTZ '2025-11-10 00:00:00+00' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, instance_code, area_code, area_type_code, map_code, price, currency, source_file) = 1)
SELECT * FROM t WHERE source_file <> 'EnergyPrices_2025_11.csv' UNION ALL SELECT * FROM fr
