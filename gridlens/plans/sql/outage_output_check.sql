-- Measured output during every active outage period.
WITH outages AS (
  SELECT * FROM outage_rows QUALIFY row_number() OVER (PARTITION BY instance_code, asset_code, start_series, end_series ORDER BY version DESC, update_time DESC) = 1),
readings AS (
  SELECT unit_code, ts, generation_mw, CASE resolution_code WHEN 'PT15M' THEN 0.25 WHEN 'PT30M' THEN 0.5 ELSE 1 END AS h
  FROM (SELECT ts, unit_code, resolution_code, generation_mw FROM unit_generation QUALIFY row_number() OVER (PARTITION BY ts, unit_code ORDER BY update_time DESC, resolution_code, generation_mw) = 1)
  WHERE generation_mw IS NOT NULL)
SELECT o.instance_code, o.asset_code, o.start_series, o.end_series, o.type, o.available_mw, coalesce(sum(r.h), 0) AS measured_hours,
  sum(r.generation_mw * r.h) / sum(r.h) AS mean_output_mw, max(r.generation_mw) AS max_output_mw,
  CASE WHEN o.available_mw IS NOT NULL THEN coalesce(sum(r.h) FILTER (r.generation_mw > o.available_mw), 0) END AS hours_above,
  CASE WHEN o.available_mw IS NOT NULL THEN coalesce(sum((r.generation_mw - o.available_mw) * r.h) FILTER (r.generation_mw > o.available_mw), 0) END AS energy_above_mwh
FROM outages o LEFT JOIN readings r ON r.unit_code = o.asset_code AND r.ts >= o.start_series AND (o.end_series IS NULL OR r.ts < o.end_series)
WHERE o.status = 'Active' GROUP BY 1, 2, 3, 4, 5, 6
