-- Capacity by commissioning year, country and fuel; each plant once with its largest capacity.
WITH one AS (SELECT * FROM plants QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY capacity_mw DESC NULLS LAST, name) = 1)
SELECT commissioned_year, country_code, fuel_type, count(*) AS plants, sum(capacity_mw) AS capacity_mw FROM one GROUP BY 1, 2, 3
