-- Stations by ascending count of out-of-band humidity readings.
SELECT rank() OVER (ORDER BY count(*)) AS sort_position, station_id, count(*) AS critical_readings
FROM readings
WHERE observed_at IS NOT NULL AND (humidity < 45 OR humidity > 75)
GROUP BY station_id
