-- Maximal runs of negative slots exactly 15 minutes apart; count and longest per area.
WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
p AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(price) AS price FROM cur WHERE area_type_code = 'BZN' AND (sequence IS NULL OR trim(sequence) = '' OR sequence = '1') GROUP BY 1, 2 HAVING count(price) > 0),
m AS (
  SELECT area_display_name, ts, price < 0 AS neg,
         lag(ts) OVER w AS pts, lag(price < 0) OVER w AS pneg
  FROM p WINDOW w AS (PARTITION BY area_display_name ORDER BY ts)),
s AS (
  SELECT *, CASE WHEN neg AND (pneg IS NULL OR NOT pneg OR epoch(ts) - epoch(pts) <> 900) THEN 1 ELSE 0 END AS st FROM m),
b AS (
  SELECT *, sum(st) OVER (PARTITION BY area_display_name ORDER BY ts ROWS UNBOUNDED PRECEDING) AS bid FROM s),
blocks AS (SELECT area_display_name, bid, count(*) AS n, min(ts) AS start FROM b WHERE neg GROUP BY 1, 2),
best AS (
  SELECT area_display_name, n, start, row_number() OVER (PARTITION BY area_display_name ORDER BY n DESC, start) AS rn FROM blocks)
SELECT a.area_display_name,
       coalesce(c.blocks, 0) AS blocks,
       coalesce(bb.n, 0) * 0.25 AS longest_block_hours,
       bb.start AS longest_block_start
FROM (SELECT DISTINCT area_display_name FROM p) a
LEFT JOIN (SELECT area_display_name, count(*) AS blocks FROM blocks GROUP BY 1) c USING (area_display_name)
LEFT JOIN (SELECT * FROM best WHERE rn = 1) bb USING (area_display_name)
