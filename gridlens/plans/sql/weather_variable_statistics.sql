-- Count, min, mean and max of every weather reading.
SELECT 'temperature_2m_c' AS variable, count(temperature_2m_c) AS count, min(temperature_2m_c)::DOUBLE AS min, avg(temperature_2m_c)::DOUBLE AS mean, max(temperature_2m_c)::DOUBLE AS max FROM weather_rows
UNION ALL
SELECT 'apparent_temperature_c' AS variable, count(apparent_temperature_c) AS count, min(apparent_temperature_c)::DOUBLE AS min, avg(apparent_temperature_c)::DOUBLE AS mean, max(apparent_temperature_c)::DOUBLE AS max FROM weather_rows
UNION ALL
SELECT 'relative_humidity_2m_pct' AS variable, count(relative_humidity_2m_pct) AS count, min(relative_humidity_2m_pct)::DOUBLE AS min, avg(relative_humidity_2m_pct)::DOUBLE AS mean, max(relative_humidity_2m_pct)::DOUBLE AS max FROM weather_rows
UNION ALL
SELECT 'precipitation_probability_pct' AS variable, count(precipitation_probability_pct) AS count, min(precipitation_probability_pct)::DOUBLE AS min, avg(precipitation_probability_pct)::DOUBLE AS mean, max(precipitation_probability_pct)::DOUBLE AS max FROM weather_rows
UNION ALL
SELECT 'precipitation_mm' AS variable, count(precipitation_mm) AS count, min(precipitation_mm)::DOUBLE AS min, avg(precipitation_mm)::DOUBLE AS mean, max(precipitation_mm)::DOUBLE AS max FROM weather_rows
UNION ALL
SELECT 'cloud_cover_pct' AS variable, count(cloud_cover_pct) AS count, min(cloud_cover_pct)::DOUBLE AS min, avg(cloud_cover_pct)::DOUBLE AS mean, max(cloud_cover_pct)::DOUBLE AS max FROM weather_rows
UNION ALL
SELECT 'wind_speed_10m_ms' AS variable, count(wind_speed_10m_ms) AS count, min(wind_speed_10m_ms)::DOUBLE AS min, avg(wind_speed_10m_ms)::DOUBLE AS mean, max(wind_speed_10m_ms)::DOUBLE AS max FROM weather_rows
UNION ALL
SELECT 'wind_speed_80m_ms' AS variable, count(wind_speed_80m_ms) AS count, min(wind_speed_80m_ms)::DOUBLE AS min, avg(wind_speed_80m_ms)::DOUBLE AS mean, max(wind_speed_80m_ms)::DOUBLE AS max FROM weather_rows
UNION ALL
SELECT 'wind_gusts_10m_ms' AS variable, count(wind_gusts_10m_ms) AS count, min(wind_gusts_10m_ms)::DOUBLE AS min, avg(wind_gusts_10m_ms)::DOUBLE AS mean, max(wind_gusts_10m_ms)::DOUBLE AS max FROM weather_rows
UNION ALL
SELECT 'wind_direction_10m_deg' AS variable, count(wind_direction_10m_deg) AS count, min(wind_direction_10m_deg)::DOUBLE AS min, avg(wind_direction_10m_deg)::DOUBLE AS mean, max(wind_direction_10m_deg)::DOUBLE AS max FROM weather_rows
UNION ALL
SELECT 'shortwave_radiation_wm2' AS variable, count(shortwave_radiation_wm2) AS count, min(shortwave_radiation_wm2)::DOUBLE AS min, avg(shortwave_radiation_wm2)::DOUBLE AS mean, max(shortwave_radiation_wm2)::DOUBLE AS max FROM weather_rows
UNION ALL
SELECT 'direct_radiation_wm2' AS variable, count(direct_radiation_wm2) AS count, min(direct_radiation_wm2)::DOUBLE AS min, avg(direct_radiation_wm2)::DOUBLE AS mean, max(direct_radiation_wm2)::DOUBLE AS max FROM weather_rows
UNION ALL
SELECT 'diffuse_radiation_wm2' AS variable, count(diffuse_radiation_wm2) AS count, min(diffuse_radiation_wm2)::DOUBLE AS min, avg(diffuse_radiation_wm2)::DOUBLE AS mean, max(diffuse_radiation_wm2)::DOUBLE AS max FROM weather_rows
UNION ALL
SELECT 'weather_code' AS variable, count(weather_code) AS count, min(weather_code)::DOUBLE AS min, avg(weather_code)::DOUBLE AS mean, max(weather_code)::DOUBLE AS max FROM weather_rows
