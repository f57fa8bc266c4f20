-- Each alert against the 168 hours before its clock hour.
WITH used AS (
    SELECT *, date_trunc('hour', observed_at) AS hour_start,
           CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS valid_humidity
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
),
alerts AS (SELECT * FROM used WHERE temperature >= 32 OR temperature <= -12),
weeks AS (
    SELECT a.station_id, a.hour_start, count(u.temperature) AS baseline_readings,
           avg(u.temperature) AS avg_temperature_7d, avg(u.valid_humidity) AS avg_humidity_7d
    FROM (SELECT DISTINCT station_id, hour_start FROM alerts) AS a
    LEFT JOIN used AS u
      ON u.station_id = a.station_id
     AND u.observed_at >= a.hour_start - INTERVAL 168 HOUR AND u.observed_at < a.hour_start
    GROUP BY ALL
)
SELECT station_id, observed_at, temperature, humidity,
       baseline_readings, avg_temperature_7d, avg_humidity_7d,
       temperature - avg_temperature_7d AS temp_vs_7d,
       valid_humidity - avg_humidity_7d AS humidity_vs_7d
FROM alerts JOIN weeks USING (station_id, hour_start)
