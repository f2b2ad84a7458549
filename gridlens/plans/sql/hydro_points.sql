-- Latest hydro and pumped output at the mean position of the country's plants.
WITH g AS (SELECT * FROM generation_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1),
cl AS (SELECT plant_id, name, country_code, capacity_mw,
         CASE trim(plant_type_code) WHEN 'ROR' THEN 'Run-of-river' WHEN 'STO' THEN 'Storage' WHEN 'PS' THEN 'Pumped storage' WHEN 'Canal' THEN 'Canal' ELSE 'Unknown' END AS plant_type
  FROM plants WHERE fuel_type = 'Hydro'),
one AS (SELECT * FROM cl QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY capacity_mw DESC NULLS LAST, name) = 1),
hcap AS (SELECT country_code, sum(capacity_mw) AS hydro_capacity_mw FROM one GROUP BY 1),
rec AS (SELECT * FROM g WHERE ts >= TIMESTAMPTZ '2025-12-04 12:00:00+00' AND ts <= TIMESTAMPTZ '2025-12-07 12:00:00+00'),
lt AS (SELECT map_code, max(ts) AS ts FROM rec GROUP BY 1),
sn AS (SELECT rec.map_code, rec.ts, sum(generation_mw) FILTER (WHERE production_type LIKE 'Hydro%') AS hydro_mw, sum(generation_mw) AS total_mw
       FROM rec JOIN lt USING (map_code, ts) GROUP BY 1, 2),
snap AS (SELECT sn.*, CASE WHEN total_mw > 0 THEN hydro_mw / total_mw END AS hydro_share, hcap.hydro_capacity_mw,
                CASE WHEN hcap.hydro_capacity_mw > 0 THEN hydro_mw / hcap.hydro_capacity_mw END AS utilisation
         FROM sn LEFT JOIN hcap ON hcap.country_code = substr(sn.map_code, 1, 2)),
pm AS (SELECT map_code, ts, sum(generation_mw) AS pumped_mw FROM g WHERE production_type = 'Hydro Pumped Storage' GROUP BY 1, 2),
cent AS (SELECT country_code, avg(lat) AS lat, avg(lon) AS lon FROM plants WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1)
SELECT snap.map_code, snap.ts, snap.hydro_mw, pm.pumped_mw, cent.lat, cent.lon
FROM snap LEFT JOIN pm USING (map_code, ts) LEFT JOIN cent ON cent.country_code = substr(snap.map_code, 1, 2)
