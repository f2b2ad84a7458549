-- Temperature envelope over forecast vintages with leads of 1 to 47 hours.
WITH d AS (SELECT DISTINCT * FROM weather_rows),
l AS (SELECT *, (epoch(forecast_time) - epoch(date_trunc('hour', retrieved_at))) / 3600.0 AS lead FROM d)
SELECT location_id, weather_model, forecast_time, count(DISTINCT retrieved_at) AS vintages,
       avg(temperature_2m_c) AS mean_temperature_c, min(temperature_2m_c) AS min_temperature_c, max(temperature_2m_c) AS max_temperature_c
FROM l WHERE lead >= 1 AND lead <= 47 GROUP BY 1, 2, 3
