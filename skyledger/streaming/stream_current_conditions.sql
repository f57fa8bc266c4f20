-- Each station's newest usable reading.
SELECT station_id, observed_at, landed_at, temperature, humidity,
       CASE WHEN temperature >= 40 THEN 'Excessive Heat'
            WHEN temperature >= 32 THEN 'Heat Advisory'
            WHEN temperature <= -18 THEN 'Extreme Cold Warning'
            WHEN temperature <= -12 THEN 'Wind Chill Alert' END AS severity
FROM readings
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY observed_at DESC, landed_at DESC, temperature DESC, humidity DESC NULLS LAST
) = 1
