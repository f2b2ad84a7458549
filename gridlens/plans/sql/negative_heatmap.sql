-- Month by UTC hour matrix of negative-price hours per area.
WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
p AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(price) AS price FROM cur WHERE area_type_code = 'BZN' AND (sequence IS NULL OR trim(sequence) = '' OR sequence = '1') GROUP BY 1, 2 HAVING count(price) > 0)
SELECT area_display_name, strftime(ts, '%Y-%m') AS month,
       round(count(*) FILTER (WHERE hour(ts) = 0) * 0.25, 2) AS h00,
       round(count(*) FILTER (WHERE hour(ts) = 1) * 0.25, 2) AS h01,
       round(count(*) FILTER (WHERE hour(ts) = 2) * 0.25, 2) AS h02,
       round(count(*) FILTER (WHERE hour(ts) = 3) * 0.25, 2) AS h03,
       round(count(*) FILTER (WHERE hour(ts) = 4) * 0.25, 2) AS h04,
       round(count(*) FILTER (WHERE hour(ts) = 5) * 0.25, 2) AS h05,
       round(count(*) FILTER (WHERE hour(ts) = 6) * 0.25, 2) AS h06,
       round(count(*) FILTER (WHERE hour(ts) = 7) * 0.25, 2) AS h07,
       round(count(*) FILTER (WHERE hour(ts) = 8) * 0.25, 2) AS h08,
       round(count(*) FILTER (WHERE hour(ts) = 9) * 0.25, 2) AS h09,
       round(count(*) FILTER (WHERE hour(ts) = 10) * 0.25, 2) AS h10,
       round(count(*) FILTER (WHERE hour(ts) = 11) * 0.25, 2) AS h11,
       round(count(*) FILTER (WHERE hour(ts) = 12) * 0.25, 2) AS h12,
       round(count(*) FILTER (WHERE hour(ts) = 13) * 0.25, 2) AS h13,
       round(count(*) FILTER (WHERE hour(ts) = 14) * 0.25, 2) AS h14,
       round(count(*) FILTER (WHERE hour(ts) = 15) * 0.25, 2) AS h15,
       round(count(*) FILTER (WHERE hour(ts) = 16) * 0.25, 2) AS h16,
       round(count(*) FILTER (WHERE hour(ts) = 17) * 0.25, 2) AS h17,
       round(count(*) FILTER (WHERE hour(ts) = 18) * 0.25, 2) AS h18,
       round(count(*) FILTER (WHERE hour(ts) = 19) * 0.25, 2) AS h19,
       round(count(*) FILTER (WHERE hour(ts) = 20) * 0.25, 2) AS h20,
       round(count(*) FILTER (WHERE hour(ts) = 21) * 0.25, 2) AS h21,
       round(count(*) FILTER (WHERE hour(ts) = 22) * 0.25, 2) AS h22,
       round(count(*) FILTER (WHERE hour(ts) = 23) * 0.25, 2) AS h23
FROM p WHERE price < 0 GROUP BY 1, 2
