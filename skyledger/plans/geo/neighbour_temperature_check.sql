-- Each station-hour against the median of its five nearest neighbours.
WITH hourly AS (
    SELECT station_id, floor(epoch(observed_at) / 3600)::BIGINT AS hour_no,
           avg(temperature) AS mean, count(*) AS readings
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
    GROUP BY ALL
),
placed AS (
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
),
nearest AS (
    SELECT * FROM pairs
    WHERE station_id <> neighbour_id AND distance_km <= 100
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbour_id) <= 5
)
SELECT own.station_id, to_timestamp(own.hour_no * 3600) AS hour_start,
       own.mean AS avg_temperature,
       count(*)::INTEGER AS neighbours,
       (list(other.mean ORDER BY other.mean)[(count(*) + 1) // 2]
        + list(other.mean ORDER BY other.mean)[count(*) // 2 + 1]) / 2 AS neighbour_median,
       abs(own.mean - neighbour_median) > 5 AS suspect
FROM hourly AS own
JOIN nearest USING (station_id)
JOIN hourly AS other ON other.station_id = neighbour_id AND other.hour_no = own.hour_no
GROUP BY own.station_id, own.hour_no, own.mean
HAVING count(*) >= 3
