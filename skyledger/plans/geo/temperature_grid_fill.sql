-- Observed one-degree cells, and five rings of cells filled from them.
WITH RECURSIVE grids (step, utc_day, cell_row, cell_col, temperature, fill_round) AS (
    SELECT 0, observed_at::DATE, floor(latitude)::INTEGER, (floor(longitude)::INTEGER + 360) % 360,
           avg(temperature), 0
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
      AND latitude >= -90 AND latitude < 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
    UNION ALL
    SELECT step + 1, utc_day, cell_row + north, (cell_col + east + 360) % 360,
           coalesce(max(temperature) FILTER (north = 0 AND east = 0), avg(temperature)),
           coalesce(max(fill_round) FILTER (north = 0 AND east = 0), max(step) + 1)
    FROM grids, unnest([-1, 0, 1]) AS norths (north), unnest([-1, 0, 1]) AS easts (east)
    WHERE step < 5 AND cell_row + north BETWEEN -90 AND 89
    GROUP BY ALL
)
SELECT utc_day, cell_row, cell_col, temperature, fill_round FROM grids WHERE step = 5
