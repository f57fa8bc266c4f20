-- Inverse-distance means at quarter-degree nodes, trying every node of the nearby rows.
WITH daily AS (
    SELECT station_id, observed_at::DATE AS utc_day, avg(temperature) AS mean
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
    GROUP BY ALL
),
nodes AS (
    SELECT station_id, (floor(latitude * 4) + north)::INTEGER AS node_row,
           east::INTEGER AS node_col,
           2 * 6371 * asin(sqrt(least(1,
               sin(radians(node_row / 4 - latitude) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(node_row / 4))
                 * sin(radians(node_col / 4 - longitude) / 2) ** 2
           ))) AS distance_km
    FROM (SELECT * FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
         range(-3, 4) AS norths (north), range(-720, 720) AS easts (east)
)
SELECT utc_day, node_row, node_col, count(*) AS station_count,
       weighted_avg(mean, 1 / greatest(distance_km, 1) ** 2) AS temperature
FROM daily JOIN nodes USING (station_id)
WHERE distance_km <= 50 AND abs(node_row) <= 359
GROUP BY utc_day, node_row, node_col
