-- Daily cells of 4, 1 and 0.25 degrees, in which every station weighs the same.
WITH station_cells AS (
    SELECT zoom_level,
           floor(latitude / side)::INTEGER AS cell_row,
           floor(longitude / side)::INTEGER AS cell_col,
           observed_at::DATE AS utc_day, station_id,
           count(*) AS readings, avg(temperature) AS mean,
           count(*) FILTER (temperature >= 32 OR temperature <= -12) AS alerts
    FROM readings, (VALUES (0, 4e0), (1, 1e0), (2, 0.25e0)) AS zooms (zoom_level, side)
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
)
SELECT zoom_level, cell_row, cell_col, utc_day,
       sum(readings)::BIGINT AS reading_count, count(*) AS station_count,
       avg(mean) AS avg_temperature, sum(alerts)::BIGINT AS alerts
FROM station_cells
GROUP BY ALL
