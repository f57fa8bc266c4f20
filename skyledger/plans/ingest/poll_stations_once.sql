-- Each request of one poll with the latest recorded response of its station.
WITH settings AS (
    SELECT poller_id, string_split(coalesce(station_list, 'XHUB00'), ',') AS list
    FROM pollers
    WHERE NOT regexp_full_match(user_agent, '[\s\v\x85\pZ]*')
),
entries AS (
    SELECT poller_id, generate_subscripts(list, 1) AS place,
           regexp_replace(unnest(list), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS station_id
    FROM settings
),
answers AS (
    SELECT station_id, response_id, http_status, payload
    FROM poll_responses
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY polled_at DESC, response_id DESC
    ) = 1
)
SELECT poller_id,
       (row_number() OVER (PARTITION BY poller_id ORDER BY place))::INTEGER AS list_position,
       station_id, response_id,
       coalesce(http_status < 400, false) AS fetched,
       CASE WHEN http_status < 400 THEN payload END AS payload
FROM entries LEFT JOIN answers USING (station_id)
WHERE station_id <> ''
