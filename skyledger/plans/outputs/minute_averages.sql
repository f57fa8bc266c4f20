-- Means and first known position per station and minute.
SELECT station_id,
       first(latitude ORDER BY latitude IS NULL, observed_at, latitude) AS latitude,
       first(longitude ORDER BY longitude IS NULL, observed_at, longitude) AS longitude,
       avg(temperature) AS avg_temperature,
       avg(humidity) AS avg_humidity,
       date_trunc('minute', observed_at) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end
FROM readings
WHERE observed_at IS NOT NULL
GROUP BY station_id, window_start
