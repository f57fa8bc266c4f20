-- The settings that keep a poller from starting.
SELECT poller_id, 'user_agent' AS setting, user_agent AS "value"
FROM pollers
WHERE user_agent IS NULL OR regexp_full_match(user_agent, '[\s\v\x85\pZ]*')
UNION ALL
SELECT poller_id, 'poll_seconds', poll_seconds
FROM pollers
WHERE NOT regexp_full_match(
    poll_seconds, '[\s\v\x85\pZ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v\x85\pZ]*'
)
