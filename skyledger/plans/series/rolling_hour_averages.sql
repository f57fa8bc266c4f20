-- Each observation's trailing 60 minutes, the far end excluded.
SELECT station_id, observed_at,
       count(*) OVER past_hour AS reading_count,
       avg(temperature) OVER past_hour AS avg_temperature,
       min(temperature) OVER past_hour AS min_temperature,
       max(temperature) OVER past_hour AS max_temperature
FROM readings
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
WINDOW past_hour AS (
    PARTITION BY station_id ORDER BY epoch_us(observed_at)
    RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
)
QUALIFY row_number() OVER (PARTITION BY station_id, observed_at) = 1
