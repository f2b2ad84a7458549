-- Per directed border: day-ahead capacity statistics, mean flow and mean price spread (in - out).
WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
p AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(price) AS price FROM cur WHERE area_type_code = 'BZN' AND (sequence IS NULL OR trim(sequence) = '' OR sequence = '1') GROUP BY 1, 2 HAVING count(price) > 0),
f AS (SELECT * FROM flow_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name ORDER BY update_time DESC, out_map_code, in_map_code, flow_mw) = 1),
k AS (SELECT * FROM capacity_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name, contract_type ORDER BY update_time DESC, out_map_code, in_map_code, capacity_mw) = 1),
cap AS (SELECT out_area_name, in_area_name, avg(capacity_mw) AS mean_capacity_mw, min(capacity_mw) AS min_capacity_mw FROM k WHERE contract_type = 'Day ahead' GROUP BY 1, 2),
fl AS (SELECT out_area_name, in_area_name, avg(flow_mw) AS mean_flow_mw FROM f GROUP BY 1, 2),
b AS (SELECT * FROM cap FULL OUTER JOIN fl USING (out_area_name, in_area_name)),
sp AS (
  SELECT b.out_area_name, b.in_area_name, avg(i.price - o.price) AS mean_spread
  FROM b JOIN p o ON o.area_display_name = b.out_area_name JOIN p i ON i.area_display_name = b.in_area_name AND i.ts = o.ts GROUP BY 1, 2)
SELECT out_area_name, in_area_name, mean_capacity_mw, min_capacity_mw, mean_flow_mw, mean_spread FROM b LEFT JOIN sp USING (out_area_name, in_area_name)
