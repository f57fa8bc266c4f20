-- Station-minutes with New York wall-clock bounds, newest first.
WITH minutes AS (
    SELECT station_id, date_trunc('minute', observed_at) AS window_start,
           avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
    FROM readings
    WHERE observed_at IS NOT NULL
    GROUP BY ALL
)
SELECT rank() OVER (ORDER BY window_start DESC) AS sort_position, station_id, window_start,
       timezone('America/New_York', window_start) AS window_start_local,
       timezone('America/New_York', window_start + INTERVAL 1 MINUTE) AS window_end_local,
       avg_temperature, avg_humidity
FROM minutes
