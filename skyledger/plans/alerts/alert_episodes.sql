-- Runs of heat or cold observations at most three hours apart.
WITH series AS (
    SELECT station_id, observed_at, max(temperature) AS temperature
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
    GROUP BY ALL
),
marked AS (
    SELECT *, kind IS DISTINCT FROM lag(kind) OVER in_order
              OR observed_at > lag(observed_at) OVER in_order + INTERVAL 3 HOUR AS starts
    FROM (
        SELECT *, CASE WHEN temperature >= 32 THEN 'heat'
                       WHEN temperature <= -12 THEN 'cold' END AS kind
        FROM series
    )
    WINDOW in_order AS (PARTITION BY station_id ORDER BY observed_at)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER in_order AS episode
    FROM marked
    WINDOW in_order AS (PARTITION BY station_id ORDER BY observed_at)
)
SELECT station_id, kind, min(observed_at) AS started_at, max(observed_at) AS ended_at,
       count(*) AS observations,
       if(kind = 'heat', max(temperature), min(temperature)) AS peak_temperature
FROM numbered
WHERE kind IS NOT NULL
GROUP BY station_id, kind, episode
