-- Each alert against the means of its station's last clock hour.
WITH freshest AS (
    SELECT station_id, avg(temperature) AS avg_temperature_7d, avg(humidity) AS avg_humidity_7d,
           date_trunc('hour', observed_at) AS window_start
    FROM readings
    WHERE observed_at IS NOT NULL
    GROUP BY station_id, window_start
    QUALIFY window_start = max(window_start) OVER (PARTITION BY station_id)
)
SELECT rank() OVER (ORDER BY observed_at DESC) AS sort_position,
       r.station_id, temperature, humidity, observed_at AS "timestamp", latitude, longitude,
       CASE WHEN temperature >= 40 THEN 'Excessive Heat'
            WHEN temperature >= 32 THEN 'Heat Advisory'
            WHEN temperature <= -18 THEN 'Extreme Cold Warning'
            ELSE 'Wind Chill Alert' END AS severity,
       avg_temperature_7d, avg_humidity_7d,
       temperature - avg_temperature_7d AS temp_vs_7d,
       humidity - avg_humidity_7d AS humidity_vs_7d
FROM readings AS r LEFT JOIN freshest AS f ON r.station_id IS NOT DISTINCT FROM f.station_id
WHERE observed_at IS NOT NULL AND (temperature >= 32 OR temperature <= -12)
