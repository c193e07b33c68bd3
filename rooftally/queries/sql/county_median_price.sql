SELECT county_or_parish, median(close_price) AS median_close_price
FROM sales WHERE county_or_parish IS NOT NULL GROUP BY county_or_parish
