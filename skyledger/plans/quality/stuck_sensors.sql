-- Runs of one temperature with at least six observations over at least twelve hours.
WITH series AS (
    SELECT station_id, observed_at, max(temperature) AS temperature
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
    GROUP BY ALL
),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY station_id ORDER BY observed_at)
           - row_number() OVER (PARTITION BY station_id, temperature ORDER BY observed_at) AS run
    FROM series
)
SELECT station_id, min(observed_at) AS started_at, max(observed_at) AS ended_at,
       temperature, count(*) AS observations
FROM numbered
GROUP BY station_id, temperature, run
HAVING observations >= 6 AND ended_at >= started_at + INTERVAL 12 HOUR
