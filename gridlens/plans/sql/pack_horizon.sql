-- The next 192 day-ahead load points per area as a NULL-padded array.
WITH l AS (SELECT * FROM load_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, dataset ORDER BY update_time DESC, map_code, load_mw) = 1),
r AS (SELECT map_code, ts, load_mw, row_number() OVER (PARTITION BY map_code ORDER BY ts) AS rn FROM l
      WHERE dataset = 'day_ahead' AND ts >= TIMESTAMPTZ '2025-12-06 00:00:00+00')
SELECT map_code, min(ts) AS vintage_start, CAST(count(*) AS INTEGER) AS points, list_resize(list(load_mw ORDER BY rn), 192) AS "values"
FROM r WHERE rn <= 192 GROUP BY 1
