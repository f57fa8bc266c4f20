-- Pauses of more than three hours, with the readings that landed during them.
WITH used AS (SELECT * FROM readings WHERE station_id IS NOT NULL AND observed_at IS NOT NULL),
gaps AS (
    SELECT station_id, observed_at AS gap_start, lead(observed_at) OVER in_order AS gap_end
    FROM (SELECT DISTINCT station_id, observed_at FROM used)
    WINDOW in_order AS (PARTITION BY station_id ORDER BY observed_at)
    QUALIFY gap_end > gap_start + INTERVAL 3 HOUR
)
SELECT g.station_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       count(landed_at) AS polls_in_gap,
       if(polls_in_gap > 0, 'station_silent', 'not_polled') AS cause
FROM gaps AS g
LEFT JOIN used AS u
  ON u.station_id = g.station_id AND landed_at > gap_start + INTERVAL 1 HOUR AND landed_at < gap_end
GROUP BY g.station_id, gap_start, gap_end
