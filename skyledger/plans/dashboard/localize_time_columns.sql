-- The stated and the landing time of every line that is a JSON object, on a New York clock.
WITH objects AS (
    SELECT *,
           CASE WHEN json_type(body, '$.timestamp') = 'VARCHAR'
                THEN body ->> '$.timestamp' END AS stamp
    FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS body FROM landed_lines)
    WHERE json_type(body) = 'OBJECT'
)
SELECT file_name, line_no, stamp AS "timestamp",
       CASE WHEN regexp_full_match(
                stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?'
            )
            THEN timezone('America/New_York', try_cast(stamp AS TIMESTAMPTZ))
       END AS timestamp_local,
       timezone('America/New_York', landed_at) AS landed_at_local
FROM objects
