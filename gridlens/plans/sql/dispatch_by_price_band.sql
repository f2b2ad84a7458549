-- Mean storage and hydro output per day-ahead price band.
WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
p AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(price) AS price FROM cur WHERE area_type_code = 'BZN' AND (sequence IS NULL OR trim(sequence) = '' OR sequence = '1') GROUP BY 1, 2 HAVING count(price) > 0),
g AS (SELECT * FROM generation_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1),
gt AS (
  SELECT area_display_name, ts,
         sum(CASE WHEN production_type IN ('Hydro Pumped Storage', 'Energy storage') THEN coalesce(generation_mw, 0) ELSE 0 END) AS dis,
         sum(CASE WHEN production_type IN ('Hydro Pumped Storage', 'Energy storage') THEN coalesce(consumption_mw, 0) ELSE 0 END) AS chg,
         sum(CASE WHEN production_type LIKE 'Hydro%' THEN coalesce(generation_mw, 0) ELSE 0 END) AS hyd
  FROM g GROUP BY 1, 2),
j AS (
  SELECT p.area_display_name, p.price, gt.dis, gt.chg, gt.hyd,
         CASE WHEN price >= 200 THEN 200 WHEN price >= 100 THEN 100 WHEN price >= 50 THEN 50 WHEN price >= 25 THEN 25 WHEN price >= 0 THEN 0 END::DOUBLE AS band_lower,
         CASE WHEN price < 0 THEN 0 WHEN price < 25 THEN 25 WHEN price < 50 THEN 50 WHEN price < 100 THEN 100 WHEN price < 200 THEN 200 END::DOUBLE AS band_upper
  FROM p JOIN gt USING (area_display_name, ts))
SELECT area_display_name, band_lower, band_upper, count(*) AS slots, avg(dis) AS mean_discharge_mw, avg(chg) AS mean_charge_mw, avg(hyd) AS mean_hydro_mw
FROM j GROUP BY 1, 2, 3
