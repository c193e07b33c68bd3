SELECT row_id, feature_id, district_name
FROM sales LEFT JOIN containments USING (longitude, latitude) WHERE placeable
