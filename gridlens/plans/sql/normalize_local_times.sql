-- Plain hour labels to UTC: ambiguous NULL, skipped times moved past the gap.
WITH d AS (SELECT DISTINCT delivery_date, label FROM auction_cells),
w AS (SELECT *, CAST(delivery_date AS TIMESTAMP) + to_hours(CAST(regexp_extract(label, '^Hour (\d{1,2})([AB]?) Q([1-4])$', 1) AS INTEGER) - 1)
           + to_minutes((CAST(regexp_extract(label, '^Hour (\d{1,2})([AB]?) Q([1-4])$', 3) AS INTEGER) - 1) * 15) AS wall, regexp_extract(label, '^Hour (\d{1,2})([AB]?) Q([1-4])$', 2) AS sfx FROM d WHERE regexp_matches(label, '^Hour (\d{1,2})([AB]?) Q([1-4])$')),
z AS (SELECT *, timezone('Europe/Berlin', wall) AS cand FROM w),
z2 AS (SELECT *, CASE WHEN timezone('Europe/Berlin', cand - INTERVAL 1 HOUR) = wall THEN cand - INTERVAL 1 HOUR ELSE cand END AS first_i FROM z),
z3 AS (SELECT *, timezone('Europe/Berlin', first_i) <> wall AS missing, timezone('Europe/Berlin', first_i + INTERVAL 1 HOUR) = wall AS amb FROM z2)
SELECT delivery_date, label,
       CASE WHEN missing THEN timezone('Europe/Berlin', date_trunc('hour', wall) + INTERVAL 1 HOUR) WHEN amb THEN NULL ELSE first_i END AS start_utc
FROM z3 WHERE sfx = ''
