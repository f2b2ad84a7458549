-- German or mixed-notation text numbers to doubles; junk to NULL.
WITH d AS (SELECT DISTINCT value_text FROM auction_cells),
t AS (SELECT value_text, regexp_replace(trim(value_text), '\s+', '', 'g') AS s FROM d),
n AS (
  SELECT value_text,
         CASE WHEN s LIKE '%,%' AND s LIKE '%.%' THEN replace(replace(s, '.', ''), ',', '.')
              WHEN s LIKE '%,%' THEN replace(s, ',', '.') ELSE s END AS x
  FROM t)
SELECT value_text,
       CASE WHEN value_text IS NULL OR lower(trim(value_text)) IN ('', 'nan', 'none', 'null', '-') THEN NULL
            WHEN regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(x AS DOUBLE) END AS value
FROM n
