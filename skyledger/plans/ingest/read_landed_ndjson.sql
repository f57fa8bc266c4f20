-- The lines that are whole JSON objects with an ISO-8601 time.
WITH lines AS (
    SELECT body, landed_at, body ->> '$.station_id' AS station_id,
           CASE WHEN json_type(body, '$.temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (body ->> '$.temperature')::DOUBLE END AS temperature,
           CASE WHEN json_type(body, '$.humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (body ->> '$.humidity')::DOUBLE END AS humidity,
           CASE WHEN regexp_full_match(
                    body ->> '$.timestamp',
                    '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?'
                )
                THEN try_cast(body ->> '$.timestamp' AS TIMESTAMPTZ) END AS observed_at
    FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS body FROM landed_lines)
)
SELECT station_id, temperature, humidity, observed_at AS "timestamp",
       CASE WHEN json_type(body, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (body ->> '$.latitude')::DOUBLE END AS latitude,
       CASE WHEN json_type(body, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (body ->> '$.longitude')::DOUBLE END AS longitude
FROM lines
WHERE observed_at IS NOT NULL
