-- Current capacities table.
SELECT * FROM capacity_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name, contract_type ORDER BY update_time DESC, out_map_code, in_map_code, capacity_mw) = 1
