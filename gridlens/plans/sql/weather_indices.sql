-- Energy-weather indices and a WMO label for every forecast row.
WITH i AS (
  SELECT location_id, weather_model, retrieved_at, forecast_time,
         CASE WHEN temperature_2m_c IS NOT NULL THEN greatest(18 - temperature_2m_c, 0) END AS heating_degree_18c,
         CASE WHEN temperature_2m_c IS NOT NULL THEN greatest(temperature_2m_c - 22, 0) END AS cooling_degree_22c,
         CASE WHEN shortwave_radiation_wm2 IS NOT NULL THEN least(greatest(shortwave_radiation_wm2 / 1000, 0), 1) END AS solar_generation_index,
         CASE WHEN wind_speed_80m_ms IS NOT NULL THEN least(pow(greatest(wind_speed_80m_ms, 0) / 12, 3), 1) END AS wind_generation_index,
         CASE WHEN weather_code IS NULL THEN NULL WHEN weather_code = 0 THEN 'Clear sky' WHEN weather_code = 1 THEN 'Mainly clear' WHEN weather_code = 2 THEN 'Partly cloudy' WHEN weather_code = 3 THEN 'Overcast' WHEN weather_code = 45 THEN 'Fog' WHEN weather_code = 48 THEN 'Depositing rime fog' WHEN weather_code = 51 THEN 'Light drizzle' WHEN weather_code = 53 THEN 'Moderate drizzle' WHEN weather_code = 55 THEN 'Dense drizzle' WHEN weather_code = 56 THEN 'Light freezing drizzle' WHEN weather_code = 57 THEN 'Dense freezing drizzle' WHEN weather_code = 61 THEN 'Slight rain' WHEN weather_code = 63 THEN 'Moderate rain' WHEN weather_code = 65 THEN 'Heavy rain' WHEN weather_code = 66 THEN 'Light freezing rain' WHEN weather_code = 67 THEN 'Heavy freezing rain' WHEN weather_code = 71 THEN 'Slight snow fall' WHEN weather_code = 73 THEN 'Moderate snow fall' WHEN weather_code = 75 THEN 'Heavy snow fall' WHEN weather_code = 77 THEN 'Snow grains' WHEN weather_code = 80 THEN 'Slight rain showers' WHEN weather_code = 81 THEN 'Moderate rain showers' WHEN weather_code = 82 THEN 'Violent rain showers' WHEN weather_code = 85 THEN 'Slight snow showers' WHEN weather_code = 86 THEN 'Heavy snow showers' WHEN weather_code = 95 THEN 'Thunderstorm' WHEN weather_code = 96 THEN 'Thunderstorm with slight hail' WHEN weather_code = 99 THEN 'Thunderstorm with heavy hail' ELSE 'WMO code ' || CAST(weather_code AS VARCHAR) END AS weather_label
  FROM weather_rows)
SELECT location_id, weather_model, retrieved_at, forecast_time, heating_degree_18c, cooling_degree_22c, solar_generation_index, wind_generation_index,
       CASE WHEN wind_generation_index IS NOT NULL AND solar_generation_index IS NOT NULL
            THEN least(greatest(0.55 * wind_generation_index + 0.45 * solar_generation_index, 0), 1) END AS renewables_weather_index,
       heating_degree_18c + 0.75 * cooling_degree_22c AS load_weather_index, weather_label
FROM i
