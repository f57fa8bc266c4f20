-- The copy of each observation that landed last.
SELECT station_id, observed_at, temperature, humidity, latitude, longitude,
       count(*) OVER observation AS copies,
       min(landed_at) OVER observation AS first_landed_at,
       landed_at AS last_landed_at,
       count(DISTINCT temperature) OVER observation > 1 AS corrected
FROM readings
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
WINDOW observation AS (PARTITION BY station_id, observed_at)
QUALIFY row_number() OVER (
    observation ORDER BY landed_at DESC, temperature DESC NULLS LAST, humidity DESC NULLS LAST,
                         latitude DESC NULLS LAST, longitude DESC NULLS LAST
) = 1
