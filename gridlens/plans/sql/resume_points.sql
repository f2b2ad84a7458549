-- Chunked ranges still to load per load series.
WITH s AS (
  SELECT area_display_name, area_type_code, dataset, greatest(TIMESTAMPTZ '2025-10-01 00:00:00+00', max(ts) - INTERVAL 2 DAY) AS r
  FROM load_rows GROUP BY 1, 2, 3),
c AS (SELECT *, unnest(range(0, CAST(ceil((epoch(TIMESTAMPTZ '2025-12-10 00:00:00+00') - epoch(r)) / 604800) AS BIGINT))) AS k FROM s)
SELECT area_display_name, area_type_code, dataset, r + to_seconds(k * 604800) AS range_start,
       least(r + to_seconds((k + 1) * 604800), TIMESTAMPTZ '2025-12-10 00:00:00+00') AS range_end
FROM c WHERE r + to_seconds(k * 604800) < TIMESTAMPTZ '2025-12-10 00:00:00+00'
