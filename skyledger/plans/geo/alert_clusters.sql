-- Each alerting station with all that it reaches by links of at most 50 km.
WITH RECURSIVE placed AS (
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
alerting AS (
    SELECT DISTINCT observed_at::DATE AS utc_day, station_id,
           CASE WHEN temperature >= 32 THEN 'heat' WHEN temperature <= -12 THEN 'cold' END AS kind
    FROM readings SEMI JOIN placed USING (station_id)
    WHERE observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60 AND kind IS NOT NULL
),
reached (utc_day, kind, station_id, other_id) AS (
    SELECT utc_day, kind, station_id, station_id FROM alerting
    UNION
    SELECT r.utc_day, r.kind, r.station_id, p.neighbour_id
    FROM reached AS r
    JOIN pairs AS p ON p.station_id = r.other_id AND p.distance_km <= 50
    JOIN alerting AS a
      ON a.station_id = p.neighbour_id AND a.utc_day = r.utc_day AND a.kind = r.kind
)
SELECT utc_day, kind, station_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY ALL
