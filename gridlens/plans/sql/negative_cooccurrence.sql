-- Joint negative-price hours of neighbour pairs over common slots.
WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
p AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(price) AS price FROM cur WHERE area_type_code = 'BZN' AND (sequence IS NULL OR trim(sequence) = '' OR sequence = '1') GROUP BY 1, 2 HAVING count(price) > 0),
nb AS (SELECT DISTINCT area, neighbour FROM (SELECT out_area_name AS area, in_area_name AS neighbour FROM capacity_rows WHERE ts >= TIMESTAMPTZ '2025-12-08 00:00:00+00' - INTERVAL 730 DAY UNION ALL SELECT in_area_name, out_area_name FROM capacity_rows WHERE ts >= TIMESTAMPTZ '2025-12-08 00:00:00+00' - INTERVAL 730 DAY) WHERE area <> neighbour),
pp AS (
  SELECT nb.area, nb.neighbour, h.ts, h.price AS hp, n.price AS np
  FROM nb JOIN p h ON h.area_display_name = nb.area JOIN p n ON n.area_display_name = nb.neighbour AND n.ts = h.ts)
SELECT area, neighbour,
       count(*) FILTER (WHERE hp < 0) * 0.25 AS home_negative_hours,
       count(*) FILTER (WHERE np < 0) * 0.25 AS neighbour_negative_hours,
       count(*) FILTER (WHERE hp < 0 AND np < 0) * 0.25 AS both_negative_hours,
       CASE WHEN count(*) FILTER (WHERE hp < 0) > 0 THEN count(*) FILTER (WHERE hp < 0 AND np < 0) / count(*) FILTER (WHERE hp < 0) END AS share_of_home,
       avg(hp - np) FILTER (WHERE hp < 0) AS mean_spread_when_home_negative
FROM pp GROUP BY 1, 2
