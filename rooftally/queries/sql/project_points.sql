SELECT row_id, longitude, latitude, 6378137 * radians(longitude) AS x,
       CASE WHEN abs(latitude) < 90 THEN 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) END AS y
FROM sales WHERE placeable
