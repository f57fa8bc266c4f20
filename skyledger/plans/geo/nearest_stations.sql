-- The five nearest stations within 100 km, from all pairs.
WITH placed AS (
    SELECT * FROM stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
           2 * 6371 * asin(sqrt(least(1,
               sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ** 2
           ))) AS distance_km
    FROM placed AS a, placed AS b
)
SELECT station_id, (row_number() OVER nearest_first)::INTEGER AS neighbour_rank,
       neighbour_id, distance_km
FROM pairs
WHERE station_id <> neighbour_id AND distance_km <= 100
WINDOW nearest_first AS (PARTITION BY station_id ORDER BY distance_km, neighbour_id)
QUALIFY neighbour_rank <= 5
