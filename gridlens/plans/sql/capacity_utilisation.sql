-- Flow as a share of positive day-ahead capacity per directed border and time; missing flow counts as 0.
WITH f AS (SELECT * FROM flow_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name ORDER BY update_time DESC, out_map_code, in_map_code, flow_mw) = 1),
k AS (SELECT * FROM capacity_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name, contract_type ORDER BY update_time DESC, out_map_code, in_map_code, capacity_mw) = 1),
fa AS (SELECT out_area_name, in_area_name, ts, avg(flow_mw) AS flow_mw FROM f GROUP BY 1, 2, 3)
SELECT k.out_area_name, k.in_area_name, k.ts, k.capacity_mw, coalesce(fa.flow_mw, 0) AS flow_mw,
       100 * coalesce(fa.flow_mw, 0) / k.capacity_mw AS utilisation_pct
FROM k LEFT JOIN fa USING (out_area_name, in_area_name, ts)
WHERE k.contract_type = 'Day ahead' AND k.capacity_mw > 0
