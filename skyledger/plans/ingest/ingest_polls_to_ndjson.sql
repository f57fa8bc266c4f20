-- The accepted responses, flattened.
WITH bodies AS (
    SELECT *,
           CASE WHEN http_status < 400 AND json_valid(payload)
                 AND NOT regexp_matches(  -- DuckDB also takes NaN and trailing commas.
                     regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]'
                 )
                THEN payload END AS body
    FROM poll_responses
),
fields AS (
    SELECT *,
           body ->> '$.properties.temperature.value' AS temperature,
           body ->> '$.properties.relativeHumidity.value' AS humidity,
           body ->> '$.properties.timestamp' AS stamp,
           body ->> '$.geometry.coordinates[0]' AS longitude,
           body ->> '$.geometry.coordinates[1]' AS latitude,
           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS a_number
    FROM bodies
),
validated AS (
    SELECT *,
           regexp_full_match(temperature, a_number) AND regexp_full_match(humidity, a_number)
           AND stamp IS NOT NULL
           AND coalesce(json_type(body, '$.geometry'), 'NULL') IN ('NULL', 'OBJECT')
           AND coalesce(json_type(body, '$.geometry.coordinates'), 'ARRAY') = 'ARRAY'
           AND regexp_full_match(coalesce(longitude, '0'), a_number)
           AND regexp_full_match(coalesce(latitude, '0'), a_number) AS accepted
    FROM fields
)
SELECT strftime(polled_at, 'batch_%Y%m%dT%H%M%S%fZ') AS batch_name, station_id,
       try_cast(temperature AS DOUBLE) AS temperature,
       try_cast(humidity AS DOUBLE) AS humidity,
       stamp AS "timestamp",
       try_cast(latitude AS DOUBLE) AS latitude,
       try_cast(longitude AS DOUBLE) AS longitude
FROM validated
WHERE accepted
