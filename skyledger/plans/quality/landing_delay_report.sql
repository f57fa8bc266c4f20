-- Repeats and delays per poller and landing day.
WITH delays AS (
    SELECT *, landed_at::DATE AS landing_day,
           (epoch_us(landed_at) - epoch_us(observed_at)) / 1e6 AS delay
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
)
SELECT poller_id, landing_day,
       count(*) AS reading_count,
       count(*) - count(DISTINCT (station_id, observed_at)) AS repeated_readings,
       count(*) FILTER (delay > 7200) AS late_readings,
       count(*) FILTER (delay < 0) AS future_readings,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_delay_seconds,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_seconds,
       max(delay) AS max_delay_seconds
FROM delays
GROUP BY poller_id, landing_day
