-- Ten sweeps of alternating means between cell-hour levels and station offsets.
WITH RECURSIVE hourly AS (
    SELECT station_id, floor(epoch(observed_at) / 3600)::BIGINT AS hour_no,
           avg(temperature) AS mean
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
    GROUP BY ALL
),
compared AS (
    SELECT station_id, mean, (floor(latitude), floor(longitude), hour_no) AS cell_hour
    FROM hourly JOIN stations USING (station_id)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY count(*) OVER (PARTITION BY cell_hour) >= 3
),
sweeps (sweep, station_id, hours_compared, offset_c) AS (
    SELECT 0, station_id, count(*), 0::DOUBLE FROM compared GROUP BY station_id
    UNION ALL
    SELECT sweep + 1, station_id, count(*), avg(mean - cell_level)
    FROM (
        SELECT *, avg(mean - offset_c) OVER (PARTITION BY cell_hour) AS cell_level
        FROM compared JOIN sweeps USING (station_id)
        WHERE sweep < 10
    )
    GROUP BY sweep, station_id
)
SELECT station_id, hours_compared, offset_c FROM sweeps WHERE sweep = 10
