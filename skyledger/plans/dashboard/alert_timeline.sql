-- Every alert at its New York wall-clock time.
SELECT station_id, temperature, humidity,
       CASE WHEN temperature >= 40 THEN 'Excessive Heat'
            WHEN temperature >= 32 THEN 'Heat Advisory'
            WHEN temperature <= -18 THEN 'Extreme Cold Warning'
            ELSE 'Wind Chill Alert' END AS severity,
       CASE WHEN temperature >= 32 THEN 'Heat advisory threshold (≥32°C)'
            ELSE 'Wind chill threshold (≤-12°C)' END AS alert_reason,
       timezone('America/New_York', observed_at) AS timestamp_local
FROM readings
WHERE observed_at IS NOT NULL AND (temperature >= 32 OR temperature <= -12)
