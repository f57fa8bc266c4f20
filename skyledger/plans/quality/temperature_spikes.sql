-- Observations more than ten degrees above or below both neighbours within two hours.
WITH series AS (
    SELECT station_id, observed_at, max(temperature) AS temperature
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
    GROUP BY ALL
),
flanked AS (
    SELECT *, lag(temperature) OVER in_order AS previous_temperature,
           lead(temperature) OVER in_order AS next_temperature
    FROM series
    WINDOW in_order AS (PARTITION BY station_id ORDER BY observed_at)
    QUALIFY lag(observed_at) OVER in_order >= observed_at - INTERVAL 2 HOUR
        AND lead(observed_at) OVER in_order <= observed_at + INTERVAL 2 HOUR
)
SELECT *,
       (temperature >= 32 OR temperature <= -12)
           AND previous_temperature > -12 AND previous_temperature < 32
           AND next_temperature > -12 AND next_temperature < 32 AS false_alert
FROM flanked
WHERE (temperature - previous_temperature > 10 AND temperature - next_temperature > 10)
   OR (previous_temperature - temperature > 10 AND next_temperature - temperature > 10)
