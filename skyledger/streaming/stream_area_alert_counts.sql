-- Readings and alerts per area and hour.
SELECT coalesce(area, 'unknown') AS area, date_trunc('hour', observed_at) AS hour_start,
       count(*) AS reading_count,
       count(*) FILTER (temperature >= 32) AS heat_alerts,
       count(*) FILTER (temperature <= -12) AS cold_alerts,
       (heat_alerts + cold_alerts) / reading_count AS alert_share
FROM readings LEFT JOIN stations USING (station_id)
WHERE observed_at IS NOT NULL
GROUP BY 1, 2
