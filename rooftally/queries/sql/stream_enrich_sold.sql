SELECT row_id, listing_key, year_month, close_price, price_per_sqft, rate_30yr_fixed
FROM sales LEFT JOIN monthly_rates USING (year_month) WHERE NOT invalid_numeric_flag
