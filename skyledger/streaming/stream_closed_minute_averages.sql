-- Means of the readings that landed before their minute closed, for the minutes that have closed.
WITH timed AS (
    SELECT *, date_trunc('minute', observed_at) AS window_start,
           window_start + INTERVAL 121 MINUTE AS closes_at
    FROM readings
    WHERE observed_at IS NOT NULL
)
SELECT station_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS reading_count,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
FROM timed
WHERE landed_at < closes_at AND closes_at <= (SELECT max(landed_at) FROM timed)
GROUP BY ALL
