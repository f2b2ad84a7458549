-- Package files whose named period ends after a two-month local window start, plus undated files.
WITH d AS (SELECT DISTINCT source_file FROM (SELECT source_file FROM price_rows UNION ALL SELECT source_file FROM load_rows)),
p AS (SELECT source_file,
        CASE WHEN regexp_matches(source_file, '_\d{4}_\d{2}($|[^0-9])') THEN make_timestamp(CAST(regexp_extract(source_file, '_(\d{4})_(\d{2})', 1) AS BIGINT), CAST(regexp_extract(source_file, '_(\d{4})_(\d{2})', 2) AS BIGINT), 1, 0, 0, 0)
             WHEN regexp_matches(source_file, '_\d{8}($|[^0-9])') THEN CAST(strptime(regexp_extract(source_file, '_(\d{8})', 1), '%Y%m%d') AS TIMESTAMP)
             WHEN regexp_matches(source_file, '_\d{4}($|[^0-9])') THEN make_timestamp(CAST(regexp_extract(source_file, '_(\d{4})', 1) AS BIGINT), 1, 1, 0, 0, 0) END AS s,
        CASE WHEN regexp_matches(source_file, '_\d{4}_\d{2}($|[^0-9])') THEN 'month' WHEN regexp_matches(source_file, '_\d{8}($|[^0-9])') THEN 'day'
             WHEN regexp_matches(source_file, '_\d{4}($|[^0-9])') THEN 'year' END AS kind
      FROM d)
SELECT source_file, timezone('Europe/Berlin', s) AS period_start,
       kind IS NULL OR timezone('Europe/Berlin', CASE kind WHEN 'month' THEN s + INTERVAL 1 MONTH WHEN 'day' THEN s + INTERVAL 1 DAY ELSE s + INTERVAL 1 YEAR END)
                       > timezone('Europe/Berlin', TIMESTAMP '2025-11-01 00:00:00') AS keep
FROM p
