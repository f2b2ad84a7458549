-- Weight-averaged latest-vintage readings and indices per country and hour.
WITH l AS (SELECT w.*, s.country_code, s.country_name, s.aggregation_weight
  FROM weather_rows w JOIN weather_sites s USING (location_id) WHERE s.enabled
  QUALIFY row_number() OVER (PARTITION BY location_id, forecast_time ORDER BY retrieved_at DESC, weather_model, temperature_2m_c, apparent_temperature_c, relative_humidity_2m_pct, precipitation_probability_pct, precipitation_mm, cloud_cover_pct, wind_speed_10m_ms, wind_speed_80m_ms, wind_gusts_10m_ms, wind_direction_10m_deg, shortwave_radiation_wm2, direct_radiation_wm2, diffuse_radiation_wm2) = 1),
i AS (SELECT *, CASE WHEN temperature_2m_c IS NOT NULL THEN greatest(18 - temperature_2m_c, 0) END AS heating_degree_18c,
         CASE WHEN temperature_2m_c IS NOT NULL THEN greatest(temperature_2m_c - 22, 0) END AS cooling_degree_22c,
         CASE WHEN shortwave_radiation_wm2 IS NOT NULL THEN least(greatest(shortwave_radiation_wm2 / 1000, 0), 1) END AS solar_generation_index,
         CASE WHEN wind_speed_80m_ms IS NOT NULL THEN least(pow(greatest(wind_speed_80m_ms, 0) / 12, 3), 1) END AS wind_generation_index FROM l),
i2 AS (SELECT *, CASE WHEN wind_generation_index IS NOT NULL AND solar_generation_index IS NOT NULL
                     THEN least(greatest(0.55 * wind_generation_index + 0.45 * solar_generation_index, 0), 1) END AS renewables_weather_index,
              heating_degree_18c + 0.75 * cooling_degree_22c AS load_weather_index FROM i),
cw AS (
  SELECT country_code, country_name, forecast_time, max(retrieved_at) AS retrieved_at,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(temperature_2m_c * aggregation_weight) / sum(aggregation_weight) END AS temperature_2m_c,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(apparent_temperature_c * aggregation_weight) / sum(aggregation_weight) END AS apparent_temperature_c,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(relative_humidity_2m_pct * aggregation_weight) / sum(aggregation_weight) END AS relative_humidity_2m_pct,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(precipitation_probability_pct * aggregation_weight) / sum(aggregation_weight) END AS precipitation_probability_pct,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(precipitation_mm * aggregation_weight) / sum(aggregation_weight) END AS precipitation_mm,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(cloud_cover_pct * aggregation_weight) / sum(aggregation_weight) END AS cloud_cover_pct,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(wind_speed_10m_ms * aggregation_weight) / sum(aggregation_weight) END AS wind_speed_10m_ms,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(wind_speed_80m_ms * aggregation_weight) / sum(aggregation_weight) END AS wind_speed_80m_ms,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(wind_gusts_10m_ms * aggregation_weight) / sum(aggregation_weight) END AS wind_gusts_10m_ms,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(shortwave_radiation_wm2 * aggregation_weight) / sum(aggregation_weight) END AS shortwave_radiation_wm2,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(direct_radiation_wm2 * aggregation_weight) / sum(aggregation_weight) END AS direct_radiation_wm2,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(diffuse_radiation_wm2 * aggregation_weight) / sum(aggregation_weight) END AS diffuse_radiation_wm2,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(heating_degree_18c * aggregation_weight) / sum(aggregation_weight) END AS heating_degree_18c,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(cooling_degree_22c * aggregation_weight) / sum(aggregation_weight) END AS cooling_degree_22c,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(solar_generation_index * aggregation_weight) / sum(aggregation_weight) END AS solar_generation_index,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(wind_generation_index * aggregation_weight) / sum(aggregation_weight) END AS wind_generation_index,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(renewables_weather_index * aggregation_weight) / sum(aggregation_weight) END AS renewables_weather_index,
         CASE WHEN sum(aggregation_weight) <> 0 THEN sum(load_weather_index * aggregation_weight) / sum(aggregation_weight) END AS load_weather_index
  FROM i2 GROUP BY 1, 2, 3)
SELECT *, CASE WHEN country_code = 'DE' THEN 'DE_LU' ELSE country_code END AS market_area FROM cw
