-- Connected sets of half-degree, six-hour blocks. A block is [slot, row, column].
WITH RECURSIVE blocks AS (
    SELECT CASE WHEN temperature >= 32 THEN 'heat' WHEN temperature <= -12 THEN 'cold' END AS kind,
           [floor(epoch(observed_at) / 21600), floor(2 * latitude),
            (floor(2 * longitude) + 720) % 720]::INTEGER[] AS block,
           if(kind = 'heat', max(temperature), min(temperature)) AS peak
    FROM readings
    WHERE station_id IS NOT NULL AND observed_at IS NOT NULL AND temperature BETWEEN -90 AND 60
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND kind IS NOT NULL
    GROUP BY kind, block
),
touching AS (
    SELECT kind, a.block, b.block AS neighbour
    FROM blocks AS a JOIN blocks AS b USING (kind)
    WHERE abs(a.block[1] - b.block[1]) <= 1 AND abs(a.block[2] - b.block[2]) <= 1
      AND abs(a.block[3] - b.block[3]) IN (0, 1, 719)
),
reached (kind, origin, block) AS (
    SELECT kind, block, block FROM touching GROUP BY kind, block HAVING block = min(neighbour)
    UNION
    SELECT kind, origin, neighbour FROM reached JOIN touching USING (kind, block)
),
labelled AS (SELECT kind, block, min(origin) AS origin FROM reached GROUP BY ALL)
SELECT kind, to_timestamp(origin[1] * 21600e0) AS first_slot,
       origin[2] AS first_row, origin[3] AS first_col,
       to_timestamp(max(block[1]) * 21600e0) AS last_slot,
       count(*) AS blocks, count(DISTINCT block[2:]) AS cells,
       if(kind = 'heat', max(peak), min(peak)) AS peak_temperature
FROM blocks JOIN labelled USING (kind, block)
GROUP BY kind, origin
