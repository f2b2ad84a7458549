-- Energy, running hours, starts, capacity factor and day-ahead revenue per unit and month.
WITH readings AS (
  SELECT * EXCLUDE (update_time), CASE resolution_code WHEN 'PT15M' THEN 0.25 WHEN 'PT30M' THEN 0.5 ELSE 1 END AS h
  FROM (SELECT ts, unit_code, resolution_code, area_display_name, generation_mw, installed_mw, update_time FROM unit_generation
        QUALIFY row_number() OVER (PARTITION BY ts, unit_code ORDER BY update_time DESC, area_display_name, resolution_code, generation_mw, installed_mw) = 1)
  WHERE generation_mw IS NOT NULL),
cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
prices AS (SELECT area_display_name, floor(epoch(ts) / 900) * 900 AS slot, avg(price) AS price FROM cur WHERE area_type_code = 'BZN' AND (sequence IS NULL OR trim(sequence) = '' OR sequence = '1') GROUP BY 1, 2 HAVING count(price) > 0),
priced AS (
  SELECT r.unit_code, r.ts, r.h, r.generation_mw, r.installed_mw, avg(p.price) AS price FROM readings r
  LEFT JOIN prices p ON p.area_display_name = r.area_display_name AND p.slot >= epoch(r.ts) AND p.slot < epoch(r.ts) + 3600 * r.h GROUP BY ALL),
marked AS (SELECT *, generation_mw > 0 AND lag(generation_mw) OVER (PARTITION BY unit_code ORDER BY ts) <= 0 AS started FROM priced)
SELECT unit_code, CAST(date_trunc('month', ts) AS DATE) AS month, sum(generation_mw * h) AS energy_mwh, coalesce(sum(h) FILTER (generation_mw > 0), 0) AS running_hours,
  count(*) FILTER (started) AS starts, sum(generation_mw * h) FILTER (installed_mw IS NOT NULL) / nullif(sum(installed_mw * h), 0) AS capacity_factor, sum(generation_mw * h * price) AS revenue_eur
FROM marked GROUP BY 1, 2
