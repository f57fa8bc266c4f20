-- Time covered, too dry and too humid per station and day. An observation holds up to two hours.
WITH series AS (
    SELECT station_id, observed_at, max(humidity) AS humidity
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND humidity BETWEEN 0 AND 100
    GROUP BY ALL
),
periods AS (
    SELECT *, least(lead(observed_at) OVER in_order, observed_at + INTERVAL 2 HOUR) AS held_until
    FROM series
    WINDOW in_order AS (PARTITION BY station_id ORDER BY observed_at)
),
pieces AS (
    SELECT station_id, humidity, date_trunc('day', observed_at) + to_days(ahead) AS midnight,
           epoch_us(least(held_until, midnight + INTERVAL 1 DAY))
               - epoch_us(greatest(observed_at, midnight)) AS held
    FROM periods, (VALUES (0), (1)) AS days (ahead)
)
SELECT station_id, midnight::DATE AS utc_day,
       sum(held) / 1e6 AS covered_seconds,
       sum(if(humidity < 45, held, 0)) / 1e6 AS dry_seconds,
       sum(if(humidity > 75, held, 0)) / 1e6 AS humid_seconds,
       (dry_seconds + humid_seconds) / covered_seconds AS out_of_band_share
FROM pieces
WHERE held > 0
GROUP BY station_id, midnight
