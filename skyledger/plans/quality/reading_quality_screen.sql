-- Readings per poller and first fault.
WITH judged AS (
    SELECT poller_id,
           CASE WHEN observed_at IS NULL THEN 'no_time'
                WHEN station_id IS NULL OR station_id = '' THEN 'no_station'
                WHEN observed_at > landed_at THEN 'future_time'
                WHEN (temperature BETWEEN -90 AND 60) IS NOT TRUE THEN 'bad_temperature'
                WHEN (humidity BETWEEN 0 AND 100) IS NOT TRUE THEN 'bad_humidity'
                WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'bad_position'
                ELSE 'clean' END AS verdict
    FROM readings
)
SELECT poller_id, verdict, count(*) AS reading_count,
       count(*) / sum(count(*)) OVER (PARTITION BY poller_id) AS poller_share
FROM judged
GROUP BY poller_id, verdict
