SELECT (SELECT count(*) FROM school_districts WHERE district_type = 'Unified') AS unified_districts,
       count(*) FILTER (placeable) AS valid_coordinate_rows, count(unified_school_district) AS matched_rows,
       count(*) - matched_rows AS unmatched_rows
FROM placed_sales
