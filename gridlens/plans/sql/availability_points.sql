-- Located plants plus country roll-ups of unlocated assets.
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
  FROM assets a LEFT JOIN ucap USING (asset_code) LEFT JOIN locs USING (asset_code)),
hrs AS (SELECT date_trunc('hour', TIMESTAMPTZ '2025-11-20 10:30:00+00') + to_hours(k) AS h FROM range(0, 24) t(k)),
spine AS (SELECT ref.*, hrs.h, lyr.layer FROM ref, hrs, (VALUES ('planned'), ('forced'), ('combined')) lyr(layer)),
ov AS (
  SELECT act.*, hrs.h FROM act JOIN hrs ON act.start_series < hrs.h + INTERVAL 1 HOUR AND (act.end_series IS NULL OR act.end_series > hrs.h)
  WHERE act.end_series IS NULL OR act.end_series > act.start_series),
ovl AS (SELECT asset_code, h, layer, available_mw FROM ov UNION ALL SELECT asset_code, h, 'combined', available_mw FROM ov),
agg AS (SELECT asset_code, h, layer, count(*) AS n, min(available_mw) AS mn FROM ovl GROUP BY 1, 2, 3),
rs AS (SELECT asset_code, h, string_agg(DISTINCT reason, '; ' ORDER BY reason) AS reasons FROM ov GROUP BY 1, 2),
hourly AS (
  SELECT s.h AS snapshot, s.asset_code, s.layer, s.asset_name, s.production_type, s.country_key, s.lon, s.lat, s.location_tag,
         coalesce(agg.n, 0) AS active_outage_count, s.installed_mw, coalesce(agg.mn, s.installed_mw) AS available_mw,
         greatest(coalesce(s.installed_mw, 0) - coalesce(coalesce(agg.mn, s.installed_mw), 0), 0) AS unavailable_mw,
         CASE WHEN s.installed_mw > 0 THEN coalesce(agg.mn, s.installed_mw) / s.installed_mw END AS availability_ratio,
         CASE WHEN s.installed_mw IS NULL OR s.installed_mw <= 0 THEN 'unknown' WHEN coalesce(agg.mn, s.installed_mw) <= 0 THEN 'red'
              WHEN coalesce(agg.mn, s.installed_mw) < s.installed_mw - greatest(1, 0.01 * s.installed_mw) THEN 'yellow' ELSE 'green' END AS status,
         CASE WHEN rs.reasons <> '' THEN rs.reasons END AS reasons
  FROM spine s LEFT JOIN agg ON agg.asset_code = s.asset_code AND agg.h = s.h AND agg.layer = s.layer
               LEFT JOIN rs ON rs.asset_code = s.asset_code AND rs.h = s.h),
cent AS (SELECT country_code AS country_key, avg(lon) AS lon, avg(lat) AS lat FROM plants WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1),
ua AS (SELECT snapshot, layer, country_key, count(DISTINCT asset_code) AS asset_count, sum(installed_mw) AS installed_mw, sum(available_mw) AS available_mw,
              sum(unavailable_mw) AS unavailable_mw FROM hourly WHERE location_tag = 'unknown' GROUP BY 1, 2, 3),
unloc AS (
  SELECT ua.snapshot, ua.layer, ua.country_key, cent.lon, cent.lat, ua.asset_count, ua.installed_mw, ua.available_mw, ua.unavailable_mw,
         CASE WHEN ua.installed_mw > 0 THEN ua.available_mw / ua.installed_mw END AS availability_ratio,
         CASE WHEN ua.installed_mw IS NULL OR ua.installed_mw <= 0 THEN 'unknown' WHEN ua.available_mw <= 0 THEN 'red'
              WHEN ua.available_mw < ua.installed_mw - greatest(1, 0.01 * ua.installed_mw) THEN 'yellow' ELSE 'green' END AS status
  FROM ua LEFT JOIN cent USING (country_key))
SELECT snapshot, layer, asset_code AS location_id, asset_name AS name, 'plant' AS display_mode, lon, lat, status, 1 AS asset_count,
       installed_mw, available_mw, unavailable_mw, availability_ratio
FROM hourly WHERE location_tag = 'exact'
UNION ALL
SELECT snapshot, layer, country_key, country_key || ' unknown assets', 'country_centroid_aggregate', lon, lat, status, asset_count,
       installed_mw, available_mw, unavailable_mw, availability_ratio
FROM unloc WHERE lon IS NOT NULL AND lat IS NOT NULL
