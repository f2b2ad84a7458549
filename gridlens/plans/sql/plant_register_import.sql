-- Located register rows, one per plant id.
SELECT plant_id, name, fuel_type, country_code, capacity_mw, lat, lon, eic_unit_codes, source FROM plants
WHERE lat IS NOT NULL AND lon IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY source, capacity_mw DESC NULLS LAST, name) = 1
