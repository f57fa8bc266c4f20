-- Each distinct alert with the first normal reading in the three hours after it.
WITH used AS (
    SELECT DISTINCT station_id, observed_at, temperature,
           temperature >= 32 OR temperature <= -12 AS alerting
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
      AND landed_at BETWEEN observed_at - INTERVAL 24 HOUR AND observed_at + INTERVAL 24 HOUR
)
SELECT a.station_id, a.observed_at AS alert_at, a.temperature AS alert_temperature,
       min(n.observed_at) AS recovered_at,
       first(n.temperature ORDER BY n.observed_at, n.temperature) AS recovery_temperature
FROM used AS a
LEFT JOIN (SELECT * FROM used WHERE NOT alerting) AS n
  ON n.station_id = a.station_id
 AND n.observed_at > a.observed_at AND n.observed_at <= a.observed_at + INTERVAL 3 HOUR
WHERE a.alerting
GROUP BY ALL
