-- The first alert of each station and kind, then always the first landed six hours or more later.
WITH RECURSIVE landings AS (
    SELECT station_id, landed_at, count(*) AS alerts,
           CASE WHEN temperature >= 32 THEN 'heat' WHEN temperature <= -12 THEN 'cold' END AS kind,
           if(kind = 'heat', max(temperature), min(temperature)) AS peak
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
      AND kind IS NOT NULL
    GROUP BY station_id, kind, landed_at
),
notified (station_id, kind, landed_at, suppressed_before) AS (
    SELECT station_id, kind, min(landed_at), 0::BIGINT FROM landings GROUP BY ALL
    UNION ALL
    SELECT station_id, kind,
           min(l.landed_at) FILTER (l.landed_at >= n.landed_at + INTERVAL 6 HOUR) AS next_at,
           sum(if(l.landed_at < n.landed_at + INTERVAL 6 HOUR, alerts, 0))
    FROM notified AS n JOIN landings AS l USING (station_id, kind)
    WHERE l.landed_at > n.landed_at
    GROUP BY station_id, kind
    HAVING next_at IS NOT NULL
)
SELECT station_id, kind, landed_at AS notified_at, peak AS temperature, suppressed_before
FROM notified JOIN landings USING (station_id, kind, landed_at)
