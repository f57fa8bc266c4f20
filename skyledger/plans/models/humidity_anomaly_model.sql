-- Distinct readings more than three residual deviations from their station's line.
WITH used AS (
    SELECT DISTINCT station_id, observed_at, temperature, humidity
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
      AND humidity BETWEEN 0 AND 100
),
fitted AS (
    SELECT *,
           regr_intercept(humidity, temperature) OVER station
           + regr_slope(humidity, temperature) OVER station * temperature AS expected_humidity
    FROM used
    WINDOW station AS (PARTITION BY station_id)
    QUALIFY count(*) OVER station >= 50 AND count(DISTINCT temperature) OVER station > 1
)
SELECT *,
       greatest(sqrt(avg((humidity - expected_humidity) ** 2) OVER (PARTITION BY station_id)), 1)
           AS residual_stddev,
       (humidity - expected_humidity) / residual_stddev AS z_score
FROM fitted
QUALIFY abs(z_score) > 3
