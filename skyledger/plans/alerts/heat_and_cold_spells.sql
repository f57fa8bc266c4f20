-- Runs of at least three local days with an alert of one kind.
WITH zones AS (
    SELECT station_id, time_zone FROM stations SEMI JOIN pg_timezone_names() ON name = time_zone
),
days AS (
    SELECT station_id, timezone(coalesce(time_zone, 'UTC'), observed_at)::DATE AS local_day,
           CASE WHEN temperature >= 32 THEN 'heat' WHEN temperature <= -12 THEN 'cold' END AS kind,
           if(kind = 'heat', max(temperature), min(temperature)) AS peak
    FROM readings LEFT JOIN zones USING (station_id)
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
      AND kind IS NOT NULL
    GROUP BY station_id, local_day, kind
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, kind ORDER BY local_day) AS place
    FROM days
)
SELECT station_id, kind, min(local_day) AS first_day, max(local_day) AS last_day,
       count(*)::INTEGER AS spell_days,
       if(kind = 'heat', max(peak), min(peak)) AS peak_temperature
FROM numbered
GROUP BY station_id, kind, local_day - place::INTEGER
HAVING count(*) >= 3
