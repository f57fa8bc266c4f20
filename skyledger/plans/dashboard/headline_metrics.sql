-- The four cards.
WITH minutes AS (
    SELECT station_id, avg(temperature) AS temperature, avg(humidity) AS humidity
    FROM readings
    WHERE observed_at IS NOT NULL
    GROUP BY station_id, date_trunc('minute', observed_at)
),
contenders (card, station_id, mean, merit) AS (
    SELECT 1, station_id, temperature, temperature FROM minutes
    UNION ALL
    SELECT 2, station_id, temperature, -temperature FROM minutes
    UNION ALL
    SELECT 3, station_id, humidity, humidity FROM minutes
),
winners AS (
    SELECT * FROM contenders
    WHERE isfinite(mean)
    QUALIFY row_number() OVER (PARTITION BY card ORDER BY merit DESC, station_id NULLS LAST) = 1
),
cards (card, title, unit) AS (
    VALUES (1, 'Hottest station', '°C'), (2, 'Coldest station', '°C'), (3, 'Highest humidity', '%')
)
SELECT card,
       if(mean IS NULL, 'Awaiting data', title) AS label,
       if(mean IS NULL, '—', printf('%.1f', mean) || unit) AS "value",
       if(mean IS NULL, '', station_id) AS detail
FROM cards LEFT JOIN winners USING (card)
UNION ALL
SELECT 4, 'Active alerts', count(*)::VARCHAR, 'stations crossing thresholds'
FROM readings
WHERE observed_at IS NOT NULL AND (temperature >= 32 OR temperature <= -12)
