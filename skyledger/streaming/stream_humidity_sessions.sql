-- Chains of dry or humid readings at most 90 minutes apart.
WITH marked AS (
    SELECT *, if(humidity < 45, 'dry', 'humid') AS kind,
           lag(observed_at) OVER (PARTITION BY station_id, kind ORDER BY observed_at) AS previous_at
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
      AND humidity BETWEEN 0 AND 100 AND (humidity < 45 OR humidity > 75)
),
numbered AS (
    SELECT *,
           count(*) FILTER (observed_at > previous_at + INTERVAL 90 MINUTE)
               OVER (PARTITION BY station_id, kind ORDER BY observed_at) AS chain_no
    FROM marked
)
SELECT station_id, kind, min(observed_at) AS started_at, max(observed_at) AS ended_at,
       count(*) AS critical_readings, min(humidity) AS min_humidity, max(humidity) AS max_humidity
FROM numbered
GROUP BY station_id, kind, chain_no
