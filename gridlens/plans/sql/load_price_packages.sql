-- Current prices: newest update per natural key (NULL keys equal).
SELECT instance_code, ts, resolution_code, area_code, area_display_name, area_type_code, map_code,
       contract_type, sequence, price, currency, update_time, source_file
FROM price_rows
QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, instance_code, area_code, area_type_code, map_code, price, currency, source_file) = 1
