-- Every heat or cold alert. NaN exceeds every number.
SELECT station_id, temperature, humidity, observed_at AS "timestamp", latitude, longitude,
       CASE WHEN temperature >= 40 THEN 'Excessive Heat'
            WHEN temperature >= 32 THEN 'Heat Advisory'
            WHEN temperature <= -18 THEN 'Extreme Cold Warning'
            ELSE 'Wind Chill Alert' END AS severity,
       CASE WHEN temperature >= 32 THEN 'Heat advisory threshold (≥32°C)'
            ELSE 'Wind chill threshold (≤-12°C)' END AS alert_reason,
       CASE WHEN t >= 27 AND h >= 40 THEN
           -8.784695e0 + 1.61139411e0 * t + 2.338549e0 * h - 0.14611605e0 * t * h
           - 0.012308094e0 * t * t - 0.016424828e0 * h * h + 0.002211732e0 * t * t * h
           + 0.00072546e0 * t * h * h - 0.000003582e0 * t * t * h * h
       END AS heat_index_c
FROM (SELECT *, temperature AS t, humidity AS h FROM readings)
WHERE observed_at IS NOT NULL AND (temperature >= 32 OR temperature <= -12)
