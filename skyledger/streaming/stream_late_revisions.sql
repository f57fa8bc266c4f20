-- The station-minutes that hold a reading which landed more than two hours late.
SELECT station_id, date_trunc('minute', observed_at) AS window_start,
       count(*) FILTER (NOT late) AS on_time_readings,
       count(*) FILTER (late) AS late_readings,
       avg(temperature) FILTER (NOT late) AS avg_temperature_before,
       avg(temperature) AS avg_temperature_after
FROM (SELECT *, landed_at > observed_at + INTERVAL 2 HOUR AS late FROM readings)
WHERE observed_at IS NOT NULL
GROUP BY ALL
HAVING late_readings > 0
