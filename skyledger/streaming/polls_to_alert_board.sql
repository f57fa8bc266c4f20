-- The alerts among the accepted responses, against their station's last clock hour.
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
),
observations AS (
    SELECT station_id, try_cast(stamp AS TIMESTAMPTZ) AS observed_at,
           try_cast(temperature AS DOUBLE) AS temperature, try_cast(humidity AS DOUBLE) AS humidity
    FROM validated
    WHERE accepted AND observed_at IS NOT NULL
      AND regexp_full_match(
          stamp, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?'
      )
),
freshest AS (
    SELECT station_id, date_trunc('hour', observed_at) AS window_start,
           avg(temperature) AS usual_temperature, avg(humidity) AS usual_humidity
    FROM observations
    GROUP BY station_id, window_start
    QUALIFY window_start = max(window_start) OVER (PARTITION BY station_id)
)
SELECT station_id, observed_at AS "timestamp", temperature, humidity,
       CASE WHEN temperature >= 40 THEN 'Excessive Heat'
            WHEN temperature >= 32 THEN 'Heat Advisory'
            WHEN temperature <= -18 THEN 'Extreme Cold Warning'
            ELSE 'Wind Chill Alert' END AS severity,
       temperature - usual_temperature AS temp_vs_7d,
       humidity - usual_humidity AS humidity_vs_7d
FROM observations JOIN freshest USING (station_id)
WHERE temperature >= 32 OR temperature <= -12
