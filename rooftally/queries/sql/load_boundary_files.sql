WITH positions AS (SELECT *, coalesce(flatten(flatten(polygons)), []) AS vertices FROM edition_features)
SELECT file_name, feature_index, district_name, district_type, crs,
       if(len(vertices) > 0, len(polygons), 0)::INTEGER AS polygon_count,
       if(len(vertices) > 0, len(flatten(polygons)), 0)::INTEGER AS ring_count,
       len(vertices)::INTEGER AS vertex_count,
       list_min([v[1] FOR v IN vertices]) AS min_x, list_min([v[2] FOR v IN vertices]) AS min_y,
       list_max([v[1] FOR v IN vertices]) AS max_x, list_max([v[2] FOR v IN vertices]) AS max_y
FROM positions
