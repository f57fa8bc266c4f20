-- The version of each observation that landed last, from the history or the new lines.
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
),
versions AS (
    SELECT station_id, observed_at, temperature, humidity, landed_at, false AS is_new FROM readings
    UNION ALL
    SELECT station_id, observed_at, temperature, humidity, landed_at, true
    FROM lines
    WHERE json_type(body, '$.station_id') = 'VARCHAR'
)
SELECT station_id, observed_at, temperature, humidity, landed_at,
       CASE WHEN bool_and(is_new) OVER observation THEN 'inserted'
            WHEN bool_or(is_new) OVER observation THEN 'matched'
            ELSE 'kept' END AS merge_action
FROM versions
WHERE station_id IS NOT NULL AND observed_at IS NOT NULL
WINDOW observation AS (PARTITION BY station_id, observed_at)
QUALIFY row_number() OVER (
    observation ORDER BY landed_at DESC, temperature DESC NULLS LAST, humidity DESC NULLS LAST
) = 1
