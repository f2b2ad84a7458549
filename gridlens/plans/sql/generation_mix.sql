-- Mean generation per technology and UTC hour for every bidding zone.
WITH g AS (SELECT * FROM generation_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1)
SELECT area_display_name, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS ts, production_type, avg(generation_mw) AS mean_mw
FROM g GROUP BY 1, 2, 3 HAVING count(generation_mw) > 0
