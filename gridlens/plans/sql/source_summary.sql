-- Freshness per (map code, dataset) of the stored load rows.
SELECT map_code, dataset, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts, max(update_time) AS last_fetch,
       (epoch(TIMESTAMPTZ '2025-12-08 00:00:00+00') - epoch(max(ts))) / 3600.0 AS age_hours,
       count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2025-12-07 00:00:00+00') AS recent_rows
FROM load_rows GROUP BY 1, 2
