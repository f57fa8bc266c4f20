-- The heat index of warm, humid readings.
SELECT station_id, observed_at, temperature, humidity,
       -8.784695e0 + 1.61139411e0 * t + 2.338549e0 * h - 0.14611605e0 * t * h
       - 0.012308094e0 * t * t - 0.016424828e0 * h * h + 0.002211732e0 * t * t * h
       + 0.00072546e0 * t * h * h - 0.000003582e0 * t * t * h * h AS heat_index_c,
       t < 32 AND heat_index_c >= 32 AS missed_by_alert
FROM (SELECT *, temperature AS t, humidity AS h FROM readings)
WHERE observed_at IS NOT NULL AND t >= 27 AND h >= 40
