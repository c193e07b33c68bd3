SELECT unified_school_district, year_month, count(*) AS record_count,
       avg(list_price) FILTER (list_price > 0) AS average_list_price
FROM listings LEFT JOIN point_districts USING (longitude, latitude) GROUP BY ALL
