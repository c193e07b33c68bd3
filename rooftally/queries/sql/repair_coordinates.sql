WITH centres AS (
    SELECT postal_code, median(latitude) AS north, median(longitude) AS east FROM sales WHERE in_region GROUP BY ALL
),
readings AS (
    SELECT row_id, postal_code, unnest(['sign', 'swapped']) AS repair,
           abs(unnest([latitude, longitude])) AS y, -abs(unnest([longitude, latitude])) AS x
    FROM sales WHERE NOT in_region
),
repairs AS (
    SELECT row_id, y, x, repair FROM readings JOIN centres USING (postal_code)
    WHERE y BETWEEN 32 AND 42.5 AND x BETWEEN -125 AND -114
      AND sin(radians(y)) * sin(radians(north)) + cos(radians(y)) * cos(radians(north)) * cos(radians(x - east))
          >= cos(25000 / 6371000)
)
SELECT row_id, coalesce(y, latitude) AS latitude, coalesce(x, longitude) AS longitude, repair
FROM sales LEFT JOIN repairs USING (row_id)
