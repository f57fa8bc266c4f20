-- Every value at every depth, by path and JSON type.
WITH RECURSIVE nodes (response_id, polled_at, field_path, node) AS (
    SELECT response_id, polled_at, '$', payload
    FROM poll_responses
    WHERE http_status < 400 AND json_valid(payload)
      AND NOT regexp_matches(  -- DuckDB also takes NaN and trailing commas.
          regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]'
      )
    UNION ALL
    SELECT response_id, polled_at,
           field_path || CASE json_type(node) WHEN 'ARRAY' THEN '[]' ELSE '.' || child.key END,
           coalesce(child.value::VARCHAR, 'null')
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT field_path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS json_type,
       count(*) AS occurrences,
       count(DISTINCT response_id) AS responses,
       min(polled_at) AS first_polled_at
FROM nodes
GROUP BY ALL
