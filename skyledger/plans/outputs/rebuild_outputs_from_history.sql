-- Row counts and the range of finite measures per output and station.
WITH timed AS (SELECT * FROM readings WHERE observed_at IS NOT NULL),
measures (output_name, station_id, measure) AS (
    SELECT 'critical', station_id, temperature
    FROM timed WHERE temperature >= 32 OR temperature <= -12
    UNION ALL
    SELECT 'avg', station_id, avg(temperature)
    FROM timed GROUP BY station_id, date_trunc('minute', observed_at)
    UNION ALL
    SELECT 'humidity', station_id, count(*)
    FROM timed WHERE humidity < 45 OR humidity > 75 GROUP BY station_id
    UNION ALL
    SELECT 'baselines', station_id, avg(temperature)
    FROM timed, range(168) AS hours(back)
    GROUP BY station_id, floor(epoch(observed_at) / 3600) - back
)
SELECT output_name, station_id, count(*) AS row_count,
       min(measure) FILTER (isfinite(measure)) AS min_value,
       max(measure) FILTER (isfinite(measure)) AS max_value
FROM measures
GROUP BY output_name, station_id
