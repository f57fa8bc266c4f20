-- One row per entry in the list of each poller that can start.
WITH settings AS (
    SELECT poller_id,
           regexp_replace(user_agent, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS user_agent,
           regexp_replace(coalesce(poll_seconds, '60'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
               AS poll_seconds,
           string_split(coalesce(station_list, 'XHUB00'), ',') AS list
    FROM pollers
),
entries AS (
    SELECT *, generate_subscripts(list, 1) AS place,
           regexp_replace(unnest(list), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS station_id
    FROM settings
    WHERE user_agent <> ''
      AND regexp_full_match(poll_seconds, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
)
SELECT poller_id,
       (row_number() OVER (PARTITION BY poller_id ORDER BY place))::INTEGER AS list_position,
       station_id,
       'https://obs.example.invalid/stations/' || station_id || '/observations/latest' AS url,
       try_cast(poll_seconds AS DOUBLE) AS poll_seconds,
       user_agent
FROM entries
WHERE station_id <> ''
