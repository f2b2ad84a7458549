-- Latest spread and next-24-hour capacities per neighbour pair.
WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
p AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(price) AS price FROM cur WHERE area_type_code = 'BZN' AND (sequence IS NULL OR trim(sequence) = '' OR sequence = '1') GROUP BY 1, 2 HAVING count(price) > 0),
nb AS (SELECT DISTINCT area, neighbour FROM (SELECT out_area_name AS area, in_area_name AS neighbour FROM capacity_rows WHERE ts >= TIMESTAMPTZ '2025-12-08 00:00:00+00' - INTERVAL 730 DAY UNION ALL SELECT in_area_name, out_area_name FROM capacity_rows WHERE ts >= TIMESTAMPTZ '2025-12-08 00:00:00+00' - INTERVAL 730 DAY) WHERE area <> neighbour),
k AS (SELECT * FROM capacity_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name, contract_type ORDER BY update_time DESC, out_map_code, in_map_code, capacity_mw) = 1),
pp AS (
  SELECT nb.area, nb.neighbour, h.ts, h.price AS hp, n.price AS np
  FROM nb JOIN p h ON h.area_display_name = nb.area JOIN p n ON n.area_display_name = nb.neighbour AND n.ts = h.ts),
lt AS (SELECT area, neighbour, max(ts) AS latest_slot, arg_max(np - hp, ts) AS latest_spread FROM pp WHERE ts <= TIMESTAMPTZ '2025-12-06 00:00:00+00' GROUP BY 1, 2),
kw AS (SELECT * FROM k WHERE contract_type = 'Day ahead' AND ts >= TIMESTAMPTZ '2025-12-06 00:00:00+00' AND ts < TIMESTAMPTZ '2025-12-07 00:00:00+00'),
ex AS (SELECT out_area_name AS area, in_area_name AS neighbour, avg(capacity_mw) AS mean_export_capacity_mw FROM kw GROUP BY 1, 2),
im AS (SELECT in_area_name AS area, out_area_name AS neighbour, avg(capacity_mw) AS mean_import_capacity_mw FROM kw GROUP BY 1, 2)
SELECT nb.area, nb.neighbour, lt.latest_slot, lt.latest_spread, ex.mean_export_capacity_mw, im.mean_import_capacity_mw
FROM nb LEFT JOIN lt USING (area, neighbour) LEFT JOIN ex USING (area, neighbour) LEFT JOIN im USING (area, neighbour)
