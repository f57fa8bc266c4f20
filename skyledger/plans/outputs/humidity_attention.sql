-- Out-of-band humidity readings per station.
SELECT station_id, count(*) AS critical_readings,
       first(latitude ORDER BY latitude IS NULL, observed_at, latitude) AS latitude,
       first(longitude ORDER BY longitude IS NULL, observed_at, longitude) AS longitude
FROM readings
WHERE observed_at IS NOT NULL AND (humidity < 45 OR humidity > 75)
GROUP BY station_id
