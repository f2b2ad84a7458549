-- One plant per single-quoted asset code of the register, preferring located rows, then the lowest plant id.
WITH c AS (
  SELECT p.*, unnest(list_distinct(list_filter(list_transform(list_concat(
           CASE WHEN eic_plant_codes IS NULL OR trim(eic_plant_codes) = 'nan' THEN [] ELSE regexp_extract_all(eic_plant_codes, '''([^'']*)''', 1) END,
           CASE WHEN eic_unit_codes IS NULL OR trim(eic_unit_codes) = 'nan' THEN [] ELSE regexp_extract_all(eic_unit_codes, '''([^'']*)''', 1) END),
         lambda x: trim(x)), lambda x: x <> '' AND x <> 'nan'))) AS asset_code
  FROM plants p)
SELECT asset_code, plant_id, name, country_code, capacity_mw, lat, lon FROM c
QUALIFY row_number() OVER (PARTITION BY asset_code ORDER BY (lat IS NOT NULL AND lon IS NOT NULL) DESC, plant_id, name, capacity_mw) = 1
