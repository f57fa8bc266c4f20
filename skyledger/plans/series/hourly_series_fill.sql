-- A regular hourly series per station, with gaps of up to six hours interpolated.
WITH hourly AS (
    SELECT station_id, floor(epoch(observed_at) / 3600)::BIGINT AS hour_no,
           avg(temperature) AS mean, count(*) AS readings
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
    GROUP BY ALL
),
grid AS (
    SELECT station_id, unnest(generate_series(min(hour_no), max(hour_no))) AS hour_no
    FROM hourly
    GROUP BY station_id
)
SELECT g.station_id, to_timestamp(g.hour_no * 3600) AS hour_start,
       CASE WHEN a.hour_no = b.hour_no THEN a.mean
            WHEN b.hour_no - a.hour_no <= 7
            THEN a.mean + (b.mean - a.mean) * (g.hour_no - a.hour_no) / (b.hour_no - a.hour_no)
       END AS temperature,
       CASE WHEN a.hour_no = b.hour_no THEN 'observed'
            WHEN b.hour_no - a.hour_no <= 7 THEN 'interpolated'
            ELSE 'missing' END AS status,
       if(a.hour_no = b.hour_no, a.readings, 0) AS reading_count
FROM grid AS g
ASOF JOIN hourly AS a ON a.station_id = g.station_id AND g.hour_no >= a.hour_no
ASOF JOIN hourly AS b ON b.station_id = g.station_id AND g.hour_no <= b.hour_no
