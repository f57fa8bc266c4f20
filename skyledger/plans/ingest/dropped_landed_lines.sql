-- The lines that are no JSON object, or have no ISO-8601 time.
WITH lines AS (
    SELECT *, body ->> '$.timestamp' AS stamp
    FROM (SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS body FROM landed_lines)
)
SELECT file_name, line_no, landed_at,
       CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_a_json_object'
            WHEN stamp IS NULL THEN 'no_time'
            ELSE 'unreadable_time' END AS reason,
       line_text
FROM lines
WHERE try_cast(stamp AS TIMESTAMPTZ) IS NULL
   OR NOT regexp_full_match(
       stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?'
   )
