-- Mean and percentiles of distinct readings per station and local hour.
WITH zones AS (
    SELECT station_id, time_zone FROM stations SEMI JOIN pg_timezone_names() ON name = time_zone
),
used AS (
    SELECT DISTINCT station_id, observed_at, temperature
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
)
SELECT station_id, hour(timezone(coalesce(time_zone, 'UTC'), observed_at))::INTEGER AS local_hour,
       count(*) AS reading_count,
       avg(temperature) AS avg_temperature,
       quantile_cont(temperature, 0.1) AS p10,
       quantile_cont(temperature, 0.5) AS p50,
       quantile_cont(temperature, 0.9) AS p90
FROM used LEFT JOIN zones USING (station_id)
GROUP BY ALL
