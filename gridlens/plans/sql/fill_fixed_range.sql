-- Hourly grid for every border series; absent hours interpolated between the nearest flows, rounded.
WITH f AS (SELECT * FROM flow_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, out_area_name, in_area_name ORDER BY update_time DESC, out_map_code, in_map_code, flow_mw) = 1),
series AS (SELECT DISTINCT out_area_name, in_area_name FROM f),
grid AS (SELECT s.*, TIMESTAMPTZ '2025-10-06 00:00:00+00' + to_hours(k) AS ts FROM series s, range(0, 1512) t(k)),
obs AS (SELECT out_area_name, in_area_name, ts, flow_mw FROM f WHERE flow_mw IS NOT NULL),
pres AS (SELECT out_area_name, in_area_name, ts, any_value(flow_mw) AS flow_mw FROM f GROUP BY 1, 2, 3),
g2 AS (SELECT grid.*, pres.ts IS NOT NULL AS present, pres.flow_mw AS v FROM grid LEFT JOIN pres USING (out_area_name, in_area_name, ts)),
lft AS (SELECT g2.*, o.ts AS lt, o.flow_mw AS lv FROM g2 ASOF LEFT JOIN obs o ON o.out_area_name = g2.out_area_name AND o.in_area_name = g2.in_area_name AND o.ts <= g2.ts),
rgt AS (SELECT lft.*, o.ts AS rt, o.flow_mw AS rv FROM lft ASOF LEFT JOIN (SELECT *, -epoch(ts) AS nt FROM obs) o
        ON o.out_area_name = lft.out_area_name AND o.in_area_name = lft.in_area_name AND o.nt <= -epoch(lft.ts))
SELECT out_area_name, in_area_name, ts,
       CASE WHEN present THEN v ELSE CAST(round(CAST(lv + (rv - lv) * (epoch(ts) - epoch(lt)) / (epoch(rt) - epoch(lt)) AS DECIMAL(38, 10)), 2) AS DOUBLE) END AS flow_mw,
       NOT present AS interpolated
FROM rgt
