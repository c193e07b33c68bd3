SELECT CASE grouping(county_or_parish, city) WHEN 0 THEN 'city' WHEN 1 THEN 'county' ELSE 'all' END AS area_level,
       county_or_parish, city, count(*) AS sale_count, median(close_price) AS median_close_price,
       median(price_per_sqft) AS median_ppsf, median(days_on_market) AS median_days_on_market
FROM screened_sales GROUP BY ROLLUP (county_or_parish, city) HAVING count(*) > 0
