-- Each station's window with the greatest start, which holds only its last clock hour.
WITH freshest AS (
    SELECT station_id, avg(temperature) AS avg_temperature_7d, avg(humidity) AS avg_humidity_7d,
           date_trunc('hour', observed_at) AS window_start
    FROM readings
    WHERE observed_at IS NOT NULL
    GROUP BY station_id, window_start
    QUALIFY window_start = max(window_start) OVER (PARTITION BY station_id)
)
SELECT rank() OVER (ORDER BY window_start DESC) AS sort_position, *,
       window_start + INTERVAL 168 HOUR AS window_end
FROM freshest
