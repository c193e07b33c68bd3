WITH unmatched AS (
    SELECT row_id, longitude AS x, latitude AS y
    FROM sales ANTI JOIN containments USING (longitude, latitude) WHERE placeable
),
feet AS (
    SELECT *, (x2 - x1) ^ 2 + (y2 - y1) ^ 2 AS squared,
           if(squared = 0, 0, least(1, greatest(0, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / squared))) AS t
    FROM unmatched JOIN district_edges ON y BETWEEN south - 0.06 AND north + 0.06
),
distances AS (
    SELECT row_id, feature_id, district_name,
           min(sqrt((x1 + t * (x2 - x1) - x) ^ 2 + (y1 + t * (y2 - y1) - y) ^ 2)) AS distance
    FROM feet GROUP BY row_id, feature_id, district_name HAVING distance <= 0.05 + 1e-9
    QUALIFY distance <= min(distance) OVER (PARTITION BY row_id) + 1e-9
)
SELECT row_id, feature_id, district_name, if(distance < 1e-9, 0, distance) AS distance_degrees
FROM unmatched LEFT JOIN distances USING (row_id)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY feature_id) = 1
