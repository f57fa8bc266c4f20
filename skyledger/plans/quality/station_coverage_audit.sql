-- Every station known to pollers, the directory or the readings.
WITH entries AS (
    SELECT poller_id,
           regexp_replace(entry, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS station_id
    FROM pollers, unnest(string_split(coalesce(station_list, 'XHUB00'), ',')) AS list (entry)
),
mentions AS (
    SELECT station_id, poller_id FROM entries WHERE station_id <> ''
    UNION ALL BY NAME
    SELECT station_id, true AS registered FROM stations
    UNION ALL BY NAME
    SELECT station_id, observed_at, landed_at FROM readings WHERE station_id IS NOT NULL
)
SELECT station_id,
       count(DISTINCT poller_id) AS poller_count,
       count(registered) > 0 AS in_directory,
       count(landed_at) AS reading_count,
       max(observed_at) AS last_observed_at,
       CASE WHEN poller_count > 0 THEN if(reading_count > 0, 'reporting', 'never_reported')
            ELSE if(reading_count > 0, 'unlisted', 'not_polled') END AS status
FROM mentions
GROUP BY station_id
