-- Pumped-storage and battery discharge and charge per area and time; NULL counts as 0.
WITH g AS (SELECT * FROM generation_rows WHERE area_type_code = 'BZN' QUALIFY row_number() OVER (PARTITION BY ts, resolution_code, area_display_name, area_type_code, production_type ORDER BY update_time DESC, map_code, generation_mw, consumption_mw) = 1)
SELECT area_display_name, ts,
       coalesce(sum(coalesce(generation_mw, 0)) FILTER (WHERE production_type = 'Hydro Pumped Storage'), 0) AS pumped_discharge_mw,
       coalesce(sum(-coalesce(consumption_mw, 0)) FILTER (WHERE production_type = 'Hydro Pumped Storage'), 0) AS pumped_charge_mw,
       coalesce(sum(coalesce(generation_mw, 0)) FILTER (WHERE production_type = 'Energy storage'), 0) AS battery_discharge_mw,
       coalesce(sum(-coalesce(consumption_mw, 0)) FILTER (WHERE production_type = 'Energy storage'), 0) AS battery_charge_mw
FROM g WHERE production_type IN ('Hydro Pumped Storage', 'Energy storage') GROUP BY 1, 2
