-- What the four outputs hold for each station of the landed lines.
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
timed AS (SELECT * FROM lines WHERE observed_at IS NOT NULL),
entries AS (
    SELECT station_id, 'reading' AS kind, temperature, humidity FROM timed
    UNION ALL
    SELECT station_id, 'minute', avg(temperature), NULL
    FROM timed GROUP BY station_id, date_trunc('minute', observed_at)
    UNION ALL
    SELECT station_id, 'baseline', avg(temperature), NULL
    FROM timed, range(168) AS hours(back)
    GROUP BY station_id, floor(epoch(observed_at) / 3600) - back
)
SELECT station_id,
       count(*) FILTER (kind = 'reading' AND (temperature >= 32 OR temperature <= -12))
           AS alert_rows,
       count(*) FILTER (kind = 'minute') AS minute_rows,
       count(*) FILTER (humidity < 45 OR humidity > 75) AS critical_readings,
       count(*) FILTER (kind = 'baseline') AS baseline_rows,
       max(temperature) FILTER (kind = 'minute') AS max_minute_temperature,
       max(temperature) FILTER (kind = 'baseline') AS max_baseline_temperature
FROM entries
GROUP BY station_id
