SELECT county_or_parish, median(close_price) AS median_close_price,
       (row_number() OVER (ORDER BY median_close_price DESC NULLS LAST, county_or_parish))::INTEGER AS price_rank
FROM sales WHERE county_or_parish IS NOT NULL GROUP BY county_or_parish
QUALIFY price_rank <= 10
