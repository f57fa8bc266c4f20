-- Each station's 168 hours up to the end of its last clock hour.
WITH used AS (
    SELECT *,
           date_trunc('hour', max(observed_at) OVER (PARTITION BY station_id)) + INTERVAL 1 HOUR
               AS window_end
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
)
SELECT station_id, window_end - INTERVAL 168 HOUR AS window_start, window_end,
       count(*) AS reading_count,
       avg(temperature) AS avg_temperature_7d,
       avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS avg_humidity_7d
FROM used
WHERE observed_at >= window_start
GROUP BY ALL
