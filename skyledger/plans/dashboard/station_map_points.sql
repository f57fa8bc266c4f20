-- One coloured point per geocoded station-minute.
WITH minutes AS (
    SELECT station_id, date_trunc('minute', observed_at) AS window_start,
           first(latitude ORDER BY latitude IS NULL, observed_at, latitude) AS latitude,
           first(longitude ORDER BY longitude IS NULL, observed_at, longitude) AS longitude,
           avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
    FROM readings
    WHERE observed_at IS NOT NULL
    GROUP BY station_id, window_start
),
colored AS (
    SELECT *,
           CASE WHEN NOT isnan(avg_temperature)
                THEN least(greatest(avg_temperature, -20), 45) END AS temp_color,
           trunc((temp_color + 20) / 65 * 255)::INTEGER AS red
    FROM minutes
    WHERE NOT isnan(latitude) AND NOT isnan(longitude)
)
SELECT station_id, window_start, [longitude, latitude] AS lon_lat,
       avg_temperature, avg_humidity, temp_color,
       CASE WHEN red IS NOT NULL THEN [red, 90, 255 - red, 220] END AS fill_color
FROM colored
