SELECT floor(16 * longitude)::INTEGER AS cell_x, floor(16 * latitude)::INTEGER AS cell_y, count(*) AS sale_count,
       median(close_price) AS median_close_price, median(price_per_sqft) AS median_ppsf
FROM sales WHERE close_price > 0 AND in_region GROUP BY ALL
