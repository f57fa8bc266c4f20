-- The last seven days' readings one by one, and the older ones per station and hour.
WITH timed AS (
    SELECT *, observed_at < date_trunc('day', max(landed_at) OVER ()) - INTERVAL 7 DAY AS expired
    FROM readings
    WHERE observed_at IS NOT NULL
)
SELECT 'raw' AS tier, station_id, observed_at AS period_start, 1::BIGINT AS reading_count,
       (temperature IS NOT NULL)::BIGINT AS temperature_count,
       (humidity IS NOT NULL)::BIGINT AS humidity_count,
       temperature AS avg_temperature, temperature AS min_temperature,
       temperature AS max_temperature, humidity AS avg_humidity
FROM timed
WHERE NOT expired
UNION ALL
SELECT 'hourly', station_id, date_trunc('hour', observed_at), count(*),
       count(temperature), count(humidity),
       avg(temperature), min(temperature), max(temperature), avg(humidity)
FROM timed
WHERE expired
GROUP BY station_id, date_trunc('hour', observed_at)
