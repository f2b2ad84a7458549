-- Auction cells to 15-minute UTC intervals with parsed values.
WITH d AS (SELECT DISTINCT delivery_date, label, market_area, metric, source_file, value_text FROM auction_cells),
w AS (SELECT *, CAST(delivery_date AS TIMESTAMP) + to_hours(CAST(regexp_extract(label, '^Hour (\d{1,2})([AB]?) Q([1-4])$', 1) AS INTEGER) - 1)
           + to_minutes((CAST(regexp_extract(label, '^Hour (\d{1,2})([AB]?) Q([1-4])$', 3) AS INTEGER) - 1) * 15) AS wall, regexp_extract(label, '^Hour (\d{1,2})([AB]?) Q([1-4])$', 2) AS sfx FROM d WHERE regexp_matches(label, '^Hour (\d{1,2})([AB]?) Q([1-4])$')),
z AS (SELECT *, timezone('Europe/Berlin', wall) AS cand FROM w),
z2 AS (SELECT *, CASE WHEN timezone('Europe/Berlin', cand - INTERVAL 1 HOUR) = wall THEN cand - INTERVAL 1 HOUR ELSE cand END AS first_i FROM z),
z3 AS (SELECT *, timezone('Europe/Berlin', first_i) <> wall AS missing, timezone('Europe/Berlin', first_i + INTERVAL 1 HOUR) = wall AS amb FROM z2),
st AS (SELECT *, CASE WHEN missing THEN NULL WHEN sfx = 'B' THEN CASE WHEN amb THEN first_i + INTERVAL 1 HOUR END ELSE first_i END AS start,
              regexp_replace(trim(value_text), '\s+', '', 'g') AS s FROM z3),
v AS (SELECT *, CASE WHEN s LIKE '%,%' AND s LIKE '%.%' THEN replace(replace(s, '.', ''), ',', '.') WHEN s LIKE '%,%' THEN replace(s, ',', '.') ELSE s END AS x FROM st WHERE start IS NOT NULL),
pv AS (SELECT market_area, metric, start, source_file, CASE WHEN value_text IS NULL OR lower(trim(value_text)) IN ('', 'nan', 'none', 'null', '-') THEN NULL
            WHEN regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(x AS DOUBLE) END AS value FROM v)
SELECT market_area, metric, start, start + INTERVAL 15 MINUTE AS "end",
       max({'source_file': source_file, 'value': value}).value AS value, max({'source_file': source_file, 'value': value}).source_file AS source_file
FROM pv GROUP BY 1, 2, 3
