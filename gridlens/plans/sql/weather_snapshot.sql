-- Per location, the latest-vintage row nearest to the reference moment (earlier on ties).
WITH l AS (SELECT location_id, forecast_time, weather_model, retrieved_at, temperature_2m_c, apparent_temperature_c, relative_humidity_2m_pct, precipitation_probability_pct, precipitation_mm, cloud_cover_pct, wind_speed_10m_ms, wind_speed_80m_ms, wind_gusts_10m_ms, wind_direction_10m_deg, shortwave_radiation_wm2, direct_radiation_wm2, diffuse_radiation_wm2, weather_code, s.country_code, s.aggregation_weight
  FROM weather_rows w JOIN weather_sites s USING (location_id) WHERE s.enabled
  QUALIFY row_number() OVER (PARTITION BY location_id, forecast_time ORDER BY retrieved_at DESC, weather_model, temperature_2m_c, apparent_temperature_c, relative_humidity_2m_pct, precipitation_probability_pct, precipitation_mm, cloud_cover_pct, wind_speed_10m_ms, wind_speed_80m_ms, wind_gusts_10m_ms, wind_direction_10m_deg, shortwave_radiation_wm2, direct_radiation_wm2, diffuse_radiation_wm2) = 1)
SELECT location_id, forecast_time, retrieved_at, temperature_2m_c, wind_speed_80m_ms, shortwave_radiation_wm2, weather_code FROM l
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY abs(epoch(forecast_time) - epoch(TIMESTAMPTZ '2025-11-20 12:30:00+00')), forecast_time) = 1
