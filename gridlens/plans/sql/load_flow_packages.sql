-- Current flows table.
SELECT * FROM flow_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name ORDER BY update_time DESC, out_area_code, out_map_code, in_area_code, in_map_code, flow_mw) = 1
