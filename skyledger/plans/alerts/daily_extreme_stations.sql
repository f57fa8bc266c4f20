-- The three hottest and coldest stations per area and day, by minute means.
WITH minutes AS (
    SELECT station_id, observed_at::DATE AS utc_day,
           date_trunc('minute', observed_at) AS window_start, avg(temperature) AS avg_temperature
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
    GROUP BY ALL
),
entries AS (
    SELECT *, direction * avg_temperature AS merit
    FROM minutes, (VALUES ('hottest', 1), ('coldest', -1)) AS boards (board, direction)
    QUALIFY row_number() OVER (
        PARTITION BY station_id, utc_day, board ORDER BY merit DESC, window_start
    ) = 1
)
SELECT area, utc_day, board, (row_number() OVER ranking)::INTEGER AS place,
       station_id, avg_temperature, window_start
FROM entries JOIN stations USING (station_id)
WHERE area IS NOT NULL
WINDOW ranking AS (PARTITION BY area, utc_day, board ORDER BY merit DESC, station_id)
QUALIFY place <= 3
