-- Capacity, country and position of every asset with an active outage.
WITH o AS (SELECT * REPLACE (CAST(version AS INTEGER) AS version) FROM outage_rows QUALIFY row_number() OVER (PARTITION BY instance_code, CAST(version AS INTEGER), start_outage, end_outage, start_series, end_series, asset_code, status, type ORDER BY update_time DESC, area_code, area_display_name, area_type_code, map_code, asset_name, asset_type, production_type, available_mw, reason, reason_text, publication_time) = 1),
lp AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY instance_code, asset_code, start_series, end_series ORDER BY version DESC NULLS LAST, update_time DESC NULLS LAST, status, type) = 1),
act AS (SELECT *, lower(type) AS layer FROM lp WHERE status = 'Active' AND coalesce(end_series, end_outage) > TIMESTAMPTZ '2025-11-20 10:30:00+00'),
c AS (
  SELECT p.*, unnest(list_distinct(list_filter(list_transform(list_concat(
           CASE WHEN eic_plant_codes IS NULL OR trim(eic_plant_codes) = 'nan' THEN [] ELSE regexp_extract_all(eic_plant_codes, '''([^'']*)''', 1) END,
           CASE WHEN eic_unit_codes IS NULL OR trim(eic_unit_codes) = 'nan' THEN [] ELSE regexp_extract_all(eic_unit_codes, '''([^'']*)''', 1) END),
         lambda x: trim(x)), lambda x: x <> '' AND x <> 'nan'))) AS asset_code
  FROM plants p),
locs AS (SELECT asset_code, plant_id, name, country_code, capacity_mw, lat, lon FROM c
  QUALIFY row_number() OVER (PARTITION BY asset_code ORDER BY (lat IS NOT NULL AND lon IS NOT NULL) DESC, plant_id, name, capacity_mw) = 1),
u AS (SELECT * FROM unit_generation QUALIFY row_number() OVER (PARTITION BY ts, unit_code ORDER BY update_time DESC, installed_mw) = 1),
assets AS (SELECT asset_code, min(asset_name) AS asset_name, min(asset_type) AS asset_type, min(production_type) AS production_type,
                  min(area_display_name) AS area_display_name, min(map_code) AS map_code FROM act GROUP BY 1),
ucap AS (SELECT unit_code AS asset_code, arg_max(installed_mw, ts) AS unit_mw FROM u WHERE installed_mw IS NOT NULL AND unit_code IN (SELECT asset_code FROM assets) GROUP BY 1),
ref AS (
  SELECT a.asset_code, a.asset_name, a.asset_type, a.production_type, coalesce(ucap.unit_mw, locs.capacity_mw) AS installed_mw,
         coalesce(locs.country_code, a.map_code) AS country_key, locs.lon, locs.lat,
         CASE WHEN locs.lon IS NOT NULL AND locs.lat IS NOT NULL THEN 'exact' ELSE 'unknown' END AS location_tag,
         a.area_display_name, a.map_code
  FROM assets a LEFT JOIN ucap USING (asset_code) LEFT JOIN locs USING (asset_code))
SELECT * FROM ref
