-- One version per run of observations at one position.
WITH series AS (
    SELECT station_id, observed_at, min([latitude, longitude]) AS spot
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
),
marked AS (
    SELECT *, spot IS DISTINCT FROM lag(spot) OVER in_order AS moved,
           lead(observed_at) OVER in_order AS next_at
    FROM series
    WINDOW in_order AS (PARTITION BY station_id ORDER BY observed_at)
),
numbered AS (
    SELECT *, (count(*) FILTER (moved) OVER in_order)::INTEGER AS version_no
    FROM marked
    WINDOW in_order AS (PARTITION BY station_id ORDER BY observed_at)
)
SELECT station_id, version_no, spot[1] AS latitude, spot[2] AS longitude,
       min(observed_at) AS valid_from,
       last(next_at ORDER BY observed_at) AS valid_to,
       count(*) AS observations
FROM numbered
GROUP BY ALL
