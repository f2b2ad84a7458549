-- Accuracy of the published day-ahead load forecast per area.
WITH l AS (SELECT * FROM load_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, dataset ORDER BY update_time DESC, map_code, load_mw) = 1),
pairs AS (
  SELECT map_code, resolution_code, ts, avg(load_mw) FILTER (WHERE dataset = 'day_ahead') AS fc, avg(load_mw) FILTER (WHERE dataset = 'actual') AS act
  FROM l GROUP BY 1, 2, 3)
SELECT map_code, count(*) AS rows, avg(abs(fc - act)) AS mae, sqrt(avg((fc - act) * (fc - act))) AS rmse, avg(fc - act) AS bias
FROM pairs WHERE fc IS NOT NULL AND act IS NOT NULL GROUP BY 1
