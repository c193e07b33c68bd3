SELECT feed, source_file, row_id, listing_key, year_month,
       CASE feed WHEN 'sold' THEN close_price ELSE list_price END AS price, rate_30yr_fixed
FROM chosen LEFT JOIN monthly_rates USING (year_month)
WHERE residential AND file_month <= (SELECT least(sold, listing) FROM latest_months)
