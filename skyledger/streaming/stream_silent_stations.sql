-- Fresh landings that are followed by more than three hours without another.
WITH landings AS (
    SELECT station_id, landed_at, max(observed_at) AS observed_at
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
    GROUP BY ALL
),
fresh AS (
    SELECT * FROM landings
    WINDOW earlier AS (
        PARTITION BY station_id ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY (observed_at > max(observed_at) OVER earlier) IS NOT FALSE
)
SELECT station_id, landed_at AS last_fresh_at, observed_at AS last_observed_at,
       landed_at + INTERVAL 3 HOUR AS notice_at
FROM fresh
QUALIFY notice_at < coalesce(
    lead(landed_at) OVER (PARTITION BY station_id ORDER BY landed_at),
    (SELECT max(landed_at) FROM landings)
)
