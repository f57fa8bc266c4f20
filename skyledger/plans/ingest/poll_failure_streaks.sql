-- Runs of at least three failed requests. The successes so far number each run.
WITH requests AS (
    SELECT *, lead(polled_at) OVER in_order AS next_at,
           count(*) FILTER (http_status < 400) OVER in_order AS successes,
           row_number() OVER in_order AS place
    FROM poll_responses
    WINDOW in_order AS (PARTITION BY poller_id, station_id ORDER BY polled_at, response_id)
)
SELECT poller_id, station_id,
       first(response_id ORDER BY place) AS first_response_id,
       min(polled_at) AS started_at,
       max(polled_at) AS ended_at,
       count(*) AS failures,
       count(*) FILTER (http_status IS NULL) AS unanswered,
       last(http_status ORDER BY place) AS last_status,
       last(next_at ORDER BY place) AS recovered_at
FROM requests
WHERE http_status IS NULL OR http_status >= 400
GROUP BY poller_id, station_id, successes
HAVING count(*) >= 3
