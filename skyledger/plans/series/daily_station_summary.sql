-- Extremes, means and alerts per station and local day.
WITH zones AS (
    SELECT station_id, time_zone FROM stations SEMI JOIN pg_timezone_names() ON name = time_zone
)
SELECT station_id, timezone(coalesce(time_zone, 'UTC'), observed_at)::DATE AS local_day,
       count(*) AS reading_count,
       min(temperature) AS min_temperature,
       max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature,
       first(observed_at ORDER BY temperature DESC, observed_at) AS hottest_at,
       avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS avg_humidity,
       count(*) FILTER (temperature >= 32 OR temperature <= -12) AS alerts
FROM readings LEFT JOIN zones USING (station_id)
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
GROUP BY ALL
