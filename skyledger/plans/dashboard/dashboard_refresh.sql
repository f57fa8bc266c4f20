-- The size and newest local time of each of the seven views.
WITH timed AS (SELECT * FROM readings WHERE observed_at IS NOT NULL),
alerts AS (SELECT * FROM timed WHERE temperature >= 32 OR temperature <= -12),
minutes AS (
    SELECT date_trunc('minute', observed_at) AS window_start,
           first(latitude ORDER BY latitude IS NULL, observed_at, latitude) AS latitude,
           first(longitude ORDER BY longitude IS NULL, observed_at, longitude) AS longitude
    FROM timed
    GROUP BY station_id, window_start
),
views (view_name, row_count, newest) AS (
    SELECT 'alerts', count(*), max(observed_at) FROM alerts
    UNION ALL
    SELECT 'timeline', count(*), max(observed_at) FROM alerts
    UNION ALL
    SELECT 'minute_averages', count(*), max(window_start) FROM minutes
    UNION ALL
    SELECT 'map_points', count(*), max(window_start)
    FROM minutes WHERE NOT isnan(latitude) AND NOT isnan(longitude)
    UNION ALL
    SELECT 'attention', count(*), NULL
    FROM (SELECT DISTINCT station_id FROM timed WHERE humidity < 45 OR humidity > 75)
    UNION ALL
    SELECT 'baselines', count(*), date_trunc('hour', max(latest))
    FROM (SELECT max(observed_at) AS latest FROM timed GROUP BY station_id)
    UNION ALL
    SELECT 'cards', 4, NULL
)
SELECT view_name, row_count, timezone('America/New_York', newest) AS newest_local FROM views
