-- Outages containing negative slots by technology and reason; top 25 per area.
WITH cur AS (SELECT * FROM price_rows QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, contract_type, sequence ORDER BY update_time DESC, area_type_code, map_code, price) = 1),
p AS (SELECT area_display_name, to_timestamp(floor(epoch(ts) / 900) * 900) AS ts, avg(price) AS price FROM cur WHERE area_type_code = 'BZN' AND (sequence IS NULL OR trim(sequence) = '' OR sequence = '1') GROUP BY 1, 2 HAVING count(price) > 0),
o AS (SELECT * REPLACE (CAST(version AS INTEGER) AS version) FROM outage_rows QUALIFY row_number() OVER (PARTITION BY instance_code, CAST(version AS INTEGER), start_outage, end_outage, start_series, end_series, asset_code, status, type ORDER BY update_time DESC, area_code, area_display_name, area_type_code, map_code, asset_name, asset_type, production_type, available_mw, reason, reason_text, publication_time) = 1),
neg AS (SELECT area_display_name, ts FROM p WHERE price < 0),
m AS (SELECT o.* FROM o WHERE EXISTS (SELECT 1 FROM neg WHERE neg.area_display_name = o.area_display_name AND o.start_series <= neg.ts AND neg.ts < o.end_series)),
a AS (
  SELECT area_display_name, production_type, coalesce(reason_text, reason, 'Unknown') AS reason, count(DISTINCT instance_code) AS affected_assets,
         CAST(round(CAST(avg(available_mw) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS avg_available_mw, min(start_outage) AS first_outage_start, max(end_outage) AS last_outage_end
  FROM m GROUP BY 1, 2, 3)
SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY area_display_name ORDER BY affected_assets DESC, avg_available_mw DESC NULLS LAST, production_type, reason) <= 25
