-- Observations whose severity differs from that of the one before.
WITH series AS (
    SELECT station_id, observed_at, max(temperature) AS temperature
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
    GROUP BY ALL
),
rated AS (
    SELECT *,
           CASE WHEN temperature >= 40 THEN 'Excessive Heat'
                WHEN temperature >= 32 THEN 'Heat Advisory'
                WHEN temperature <= -18 THEN 'Extreme Cold Warning'
                WHEN temperature <= -12 THEN 'Wind Chill Alert'
                ELSE 'Normal' END AS severity
    FROM series
),
beginnings AS (
    SELECT * FROM rated
    WINDOW in_order AS (PARTITION BY station_id ORDER BY observed_at)
    QUALIFY severity IS DISTINCT FROM lag(severity) OVER in_order
)
SELECT station_id, observed_at AS changed_at, temperature, severity,
       lag(severity) OVER in_order AS previous_severity,
       lag(observed_at) OVER in_order AS previous_since
FROM beginnings
WINDOW in_order AS (PARTITION BY station_id ORDER BY observed_at)
QUALIFY previous_severity IS NOT NULL
