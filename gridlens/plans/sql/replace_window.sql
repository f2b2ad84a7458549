-- One area's generation rows in a closed range replaced by their doubled values.
WITH t AS (SELECT * FROM generation_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, area_code, map_code, generation_mw, consumption_mw) = 1),
inr AS (SELECT *, map_code = 'DE_LU' AND ts >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND ts <= TIMESTAMPTZ '2025-11-07 23:45:00+00' AS scoped FROM t)
SELECT * EXCLUDE (scoped) FROM inr WHERE NOT scoped
UNION ALL SELECT * EXCLUDE (scoped) REPLACE (CAST(round(CAST(2 * generation_mw AS DECIMAL(38, 10)), 2) AS DOUBLE) AS generation_mw) FROM inr WHERE scoped AND generation_mw IS NOT NULL
