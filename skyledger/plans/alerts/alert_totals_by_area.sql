-- Alerts by severity per area and day, rolled up.
WITH alerts AS (
    SELECT station_id, temperature,
           coalesce(area, 'unknown') AS area, observed_at::DATE AS utc_day
    FROM readings LEFT JOIN stations USING (station_id)
    WHERE observed_at IS NOT NULL AND (temperature >= 32 OR temperature <= -12)
)
SELECT CASE grouping(area, utc_day) WHEN 0 THEN 'area_day' WHEN 1 THEN 'area' ELSE 'total' END
           AS grain,
       area, utc_day,
       count(*) FILTER (temperature >= 40) AS excessive_heat,
       count(*) FILTER (temperature >= 32 AND temperature < 40) AS heat_advisory,
       count(*) FILTER (temperature > -18 AND temperature <= -12) AS wind_chill_alert,
       count(*) FILTER (temperature <= -18) AS extreme_cold_warning,
       count(DISTINCT station_id) AS alerting_stations
FROM alerts
GROUP BY ROLLUP (area, utc_day)
