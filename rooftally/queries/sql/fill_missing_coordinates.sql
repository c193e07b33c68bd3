SELECT row_id, coalesce(sales.latitude, north) AS latitude, coalesce(sales.longitude, east) AS longitude,
       sales.latitude IS NULL AND north IS NOT NULL AS latfilled,
       sales.longitude IS NULL AND east IS NOT NULL AS lonfilled
FROM sales
LEFT JOIN (SELECT postal_code, median(latitude) AS north, median(longitude) AS east
           FROM sales WHERE in_region GROUP BY ALL) USING (postal_code)
