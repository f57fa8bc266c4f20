-- The distinct readings that landed within 24 hours of their own time.
SELECT DISTINCT station_id, observed_at, temperature, humidity
FROM readings
WHERE station_id IS NOT NULL
  AND landed_at BETWEEN observed_at - INTERVAL 24 HOUR AND observed_at + INTERVAL 24 HOUR
