-- Hydro register rows with decoded type, plausible years, decades, non-negative measures and map position.
SELECT plant_id, name, country_code, capacity_mw,
         CASE WHEN trim(plant_type_code) IS NULL OR trim(plant_type_code) = '' THEN 'Unknown' ELSE trim(plant_type_code) END AS plant_type_code,
         CASE trim(plant_type_code) WHEN 'ROR' THEN 'Run-of-river' WHEN 'STO' THEN 'Storage' WHEN 'PS' THEN 'Pumped storage' WHEN 'Canal' THEN 'Canal' ELSE 'Unknown' END AS plant_type,
         CASE WHEN commissioned_year BETWEEN 1800 AND 2025 THEN commissioned_year END::INTEGER AS commissioned_year,
         (CASE WHEN commissioned_year BETWEEN 1800 AND 2025 THEN commissioned_year END // 10 * 10)::INTEGER AS commissioned_decade,
         CASE WHEN head_m >= 0 THEN head_m END AS head_m,
         CASE WHEN reservoir_mcm >= 0 THEN reservoir_mcm END AS reservoir_mcm,
         coalesce(lat, dam_lat) AS map_lat, coalesce(lon, dam_lon) AS map_lon,
         CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN 'Plant' WHEN dam_lat IS NOT NULL AND dam_lon IS NOT NULL THEN 'Dam' ELSE 'Missing' END AS coordinate_source
  FROM plants WHERE fuel_type = 'Hydro'
