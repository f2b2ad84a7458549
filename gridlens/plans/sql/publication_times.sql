-- Publication instant of each sheet from its header line.
WITH d AS (SELECT DISTINCT source_file, header_line FROM auction_cells),
p AS (SELECT *,
        CASE WHEN regexp_matches(header_line, '^Published: \d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$')
             THEN CAST(strptime(regexp_extract(header_line, '^Published: (.*)Z$', 1), '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) END AS iso,
        CASE WHEN regexp_matches(header_line, '^Published: \d{4}-\d{2}-\d{2} \d{1,2}:\d{2} [AP]M$')
             THEN strptime(regexp_extract(header_line, '^Published: (.*)$', 1), '%Y-%m-%d %I:%M %p') END AS wall
      FROM d)
SELECT source_file, header_line,
       CASE WHEN iso IS NOT NULL THEN timezone('UTC', iso)
            WHEN wall IS NOT NULL THEN CASE WHEN timezone('Europe/Berlin', timezone('Europe/Berlin', wall) - INTERVAL 1 HOUR) = wall THEN timezone('Europe/Berlin', wall) - INTERVAL 1 HOUR ELSE timezone('Europe/Berlin', wall) END
       END AS published_at
FROM p
