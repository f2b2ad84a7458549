-- Hydro capacity by country and type plus an All row, for the 20 largest countries.
WITH cl AS (SELECT plant_id, name, country_code, capacity_mw,
         CASE trim(plant_type_code) WHEN 'ROR' THEN 'Run-of-river' WHEN 'STO' THEN 'Storage' WHEN 'PS' THEN 'Pumped storage' WHEN 'Canal' THEN 'Canal' ELSE 'Unknown' END AS plant_type
  FROM plants WHERE fuel_type = 'Hydro'),
one AS (SELECT * FROM cl QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY capacity_mw DESC NULLS LAST, name) = 1),
hcap AS (SELECT country_code, sum(capacity_mw) AS hydro_capacity_mw FROM one GROUP BY 1),
bt AS (SELECT country_code, plant_type, count(*) AS plants, sum(capacity_mw) AS capacity_mw FROM one GROUP BY 1, 2),
tot AS (SELECT country_code, 'All' AS plant_type, count(*) AS plants, sum(capacity_mw) AS capacity_mw FROM one GROUP BY 1),
top AS (SELECT country_code FROM tot ORDER BY capacity_mw DESC NULLS LAST, country_code LIMIT 20)
SELECT * FROM (SELECT * FROM bt UNION ALL SELECT * FROM tot) WHERE country_code IN (SELECT country_code FROM top)
