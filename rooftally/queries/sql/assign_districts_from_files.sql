WITH points AS (
    SELECT row_id, file_name, placeable,
           if(crs = 'EPSG:3857', 6378137 * radians(longitude), longitude) AS x,
           CASE WHEN crs <> 'EPSG:3857' THEN latitude
                WHEN abs(latitude) < 90 THEN 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) END AS y
    FROM sales, editions WHERE crs IN ('EPSG:3857', 'EPSG:4326', 'urn:ogc:def:crs:OGC:1.3:CRS84')
),
edges AS (
    SELECT file_name, feature_index, district_name, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
          FROM (SELECT * EXCLUDE (polygons), unnest(flatten(polygons)) AS ring
                FROM edition_features WHERE district_type = 'Unified'))
),
hits AS (
    SELECT row_id, points.file_name, feature_index, district_name
    FROM points JOIN edges ON points.file_name = edges.file_name AND y BETWEEN least(y1, y2) AND greatest(y1, y2)
    WHERE placeable GROUP BY ALL
    HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
       AND NOT bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
)
SELECT row_id, file_name, feature_index, district_name FROM points LEFT JOIN hits USING (row_id, file_name)
QUALIFY row_number() OVER (PARTITION BY row_id, file_name ORDER BY feature_index) = 1
