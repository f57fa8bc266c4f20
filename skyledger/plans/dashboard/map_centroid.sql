-- The mean position of the geocoded station-minutes.
WITH minutes AS (
    SELECT first(latitude ORDER BY latitude IS NULL, observed_at, latitude) AS latitude,
           first(longitude ORDER BY longitude IS NULL, observed_at, longitude) AS longitude
    FROM readings
    WHERE observed_at IS NOT NULL
    GROUP BY station_id, date_trunc('minute', observed_at)
)
SELECT avg(latitude) AS latitude, avg(longitude) AS longitude, count(*) AS points
FROM minutes
WHERE NOT isnan(latitude) AND NOT isnan(longitude)
