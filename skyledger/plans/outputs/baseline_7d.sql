-- Means per station and 168-hour window, with each reading copied into all of its windows.
SELECT station_id,
       avg(temperature) AS avg_temperature_7d,
       avg(humidity) AS avg_humidity_7d,
       date_trunc('hour', observed_at) - to_hours(back) AS window_start,
       window_start + INTERVAL 168 HOUR AS window_end
FROM readings, range(168) AS hours(back)
WHERE observed_at IS NOT NULL
GROUP BY station_id, window_start
