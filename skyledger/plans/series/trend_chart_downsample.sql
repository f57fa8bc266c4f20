-- The first, last, coldest and warmest point of each station's six-hour bucket.
WITH series AS (
    SELECT station_id, observed_at, max(temperature) AS temperature
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
    GROUP BY ALL
)
SELECT station_id, bucket_start, observed_at, temperature,
       row_number() OVER (bucket ORDER BY observed_at) = 1 AS is_first,
       row_number() OVER (bucket ORDER BY observed_at DESC) = 1 AS is_last,
       row_number() OVER (bucket ORDER BY temperature, observed_at) = 1 AS is_min,
       row_number() OVER (bucket ORDER BY temperature DESC, observed_at) = 1 AS is_max
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, observed_at) AS bucket_start FROM series)
WINDOW bucket AS (PARTITION BY station_id, bucket_start)
QUALIFY is_first OR is_last OR is_min OR is_max
