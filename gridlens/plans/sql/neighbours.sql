-- Areas sharing a border in either direction over the last 730 days.
SELECT DISTINCT area, neighbour FROM (SELECT out_area_name AS area, in_area_name AS neighbour FROM capacity_rows WHERE ts >= TIMESTAMPTZ '2025-12-08 00:00:00+00' - INTERVAL 730 DAY UNION ALL SELECT in_area_name, out_area_name FROM capacity_rows WHERE ts >= TIMESTAMPTZ '2025-12-08 00:00:00+00' - INTERVAL 730 DAY) WHERE area <> neighbour
