-- Readings more than 5 km from their station's registered position, as given and swapped.
WITH measured AS (
    SELECT station_id,
           list_transform(
               [[r.latitude, r.longitude], [r.longitude, r.latitude]],
               lambda spot: CASE WHEN abs(spot[1]) <= 90 AND abs(spot[2]) <= 180 THEN
                   2 * 6371 * asin(sqrt(least(1,
                       sin(radians(spot[1] - s.latitude) / 2) ** 2
                       + cos(radians(s.latitude)) * cos(radians(spot[1]))
                         * sin(radians(spot[2] - s.longitude) / 2) ** 2
                   ))) END
           ) AS km,
           (km[1] <= 5) IS NOT TRUE AS misplaced
    FROM readings AS r JOIN stations AS s USING (station_id)
    WHERE abs(s.latitude) <= 90 AND abs(s.longitude) <= 180
      AND NOT isnan(r.latitude) AND NOT isnan(r.longitude)
)
SELECT station_id, count(*) AS located_readings,
       count(*) FILTER (misplaced) AS misplaced_readings,
       count(*) FILTER (misplaced AND km[2] <= 5) AS swapped_readings,
       max(km[1]) AS max_distance_km
FROM measured
GROUP BY station_id
HAVING misplaced_readings > 0
