-- Distinct readings more than three deviations from the 168 hours before their clock hour.
WITH used AS (
    SELECT DISTINCT station_id, observed_at, temperature
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
),
scored AS (
    SELECT *, count(*) OVER prior_week AS baseline_readings,
           avg(temperature) OVER prior_week AS baseline_mean,
           stddev_samp(temperature) OVER prior_week AS baseline_stddev
    FROM used
    WINDOW prior_week AS (
        PARTITION BY station_id ORDER BY floor(epoch(observed_at) / 3600)
        RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING
    )
    QUALIFY min(temperature) OVER prior_week < max(temperature) OVER prior_week
)
SELECT *, (temperature - baseline_mean) / baseline_stddev AS z_score
FROM scored
WHERE baseline_readings >= 48 AND abs(z_score) > 3
