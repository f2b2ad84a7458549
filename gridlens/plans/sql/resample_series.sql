-- Mean generation per zone and production type in buckets of four hours, first half of November.
WITH g AS (SELECT * FROM generation_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1)
SELECT map_code, to_timestamp(floor(epoch(ts) / 14400) * 14400) AS time, production_type AS metric, avg(generation_mw) AS value
FROM g WHERE generation_mw IS NOT NULL AND ts >= '2025-11-01' AND ts < '2025-11-15' GROUP BY 1, 2, 3
