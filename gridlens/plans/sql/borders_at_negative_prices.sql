-- Flow, capacity and hours per area, neighbour and direction during the area's negative slots.
WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
p AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(price) AS price FROM cur WHERE area_type_code = 'BZN' AND (sequence IS NULL OR trim(sequence) = '' OR sequence = '1') GROUP BY 1, 2 HAVING count(price) > 0),
f AS (SELECT * FROM flow_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name ORDER BY update_time DESC, out_map_code, in_map_code, flow_mw) = 1),
k AS (SELECT * FROM capacity_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name, contract_type ORDER BY update_time DESC, out_map_code, in_map_code, capacity_mw) = 1),
neg AS (SELECT area_display_name AS area, ts FROM p WHERE price < 0),
r AS (
  SELECT out_area_name AS area, in_area_name AS neighbour, 'export' AS direction, ts, flow_mw, NULL::DOUBLE AS capacity_mw, 'F' AS src FROM f
  UNION ALL SELECT in_area_name, out_area_name, 'import', ts, flow_mw, NULL, 'F' FROM f
  UNION ALL SELECT out_area_name, in_area_name, 'export', ts, NULL, capacity_mw, 'K' FROM k WHERE contract_type = 'Day ahead'
  UNION ALL SELECT in_area_name, out_area_name, 'import', ts, NULL, capacity_mw, 'K' FROM k WHERE contract_type = 'Day ahead'),
m AS (SELECT r.* FROM r SEMI JOIN neg USING (area, ts))
SELECT area, neighbour, direction, avg(flow_mw) FILTER (WHERE src = 'F') AS mean_flow_mw,
       avg(capacity_mw) FILTER (WHERE src = 'K') AS mean_capacity_mw, count(DISTINCT ts) * 0.25 AS hours
FROM m GROUP BY 1, 2, 3
