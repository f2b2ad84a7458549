-- Energy and value per technology in negative slots; the 20 lowest values per area.
WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
p AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(price) AS price FROM cur WHERE area_type_code = 'BZN' AND (sequence IS NULL OR trim(sequence) = '' OR sequence = '1') GROUP BY 1, 2 HAVING count(price) > 0),
g AS (SELECT * FROM generation_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1),
n AS (SELECT area_display_name, ts AS slot, price FROM p WHERE price < 0),
r AS (
  SELECT g.area_display_name, g.production_type, g.generation_mw * CASE g.resolution_code WHEN 'PT15M' THEN 0.25 WHEN 'PT30M' THEN 0.5 ELSE 1 END AS e, n.price
  FROM g JOIN n ON n.area_display_name = g.area_display_name AND n.slot = to_timestamp(floor(epoch(g.ts) / 900) * 900) WHERE g.generation_mw > 0),
a AS (SELECT area_display_name, production_type, sum(e) AS energy_mwh, sum(e * price) AS value_eur FROM r GROUP BY 1, 2 HAVING sum(e) > 0)
SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY area_display_name ORDER BY value_eur, production_type) <= 20
