-- Each output's rows per station, from the backfilled observations alone and from all of them.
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
timed AS (
    SELECT station_id, temperature, humidity, observed_at, true AS backfilled
    FROM readings WHERE observed_at IS NOT NULL
    UNION ALL
    SELECT station_id, temperature, humidity, observed_at,
           landed_at < TIMESTAMPTZ '2024-11-15 00:00:00+00'
    FROM lines WHERE observed_at IS NOT NULL
),
measures (output_name, station_id, measure, backfilled) AS (
    SELECT 'critical', station_id, temperature, backfilled
    FROM timed WHERE temperature >= 32 OR temperature <= -12
    UNION ALL
    SELECT 'avg', station_id, avg(temperature), bool_or(backfilled)
    FROM timed GROUP BY station_id, date_trunc('minute', observed_at)
    UNION ALL
    SELECT 'humidity', station_id, count(*), bool_or(backfilled)
    FROM timed WHERE humidity < 45 OR humidity > 75 GROUP BY station_id
    UNION ALL
    SELECT 'baselines', station_id, avg(temperature), bool_or(backfilled)
    FROM timed, range(168) AS hours(back)
    GROUP BY station_id, floor(epoch(observed_at) / 3600) - back
)
SELECT output_name, station_id,
       count(*) FILTER (backfilled) AS backfilled_rows,
       count(*) AS final_rows,
       coalesce(sum(abs(measure)) FILTER (isfinite(measure)), 0) AS control_total
FROM measures
GROUP BY output_name, station_id
