SELECT (floor(round(rate_30yr_fixed, 6) * 4) * 25)::BIGINT AS rate_band_bp, count(*) AS sale_count,
       100.0 * count(*) FILTER (close_price > list_price) / count(*) AS above_list_percent,
       100.0 * count(*) FILTER (close_price < list_price) / count(*) AS below_list_percent,
       100.0 * count(*) FILTER (close_price = list_price) / count(*) AS at_list_percent,
       median(price_ratio) AS median_price_ratio
FROM sales LEFT JOIN monthly_rates USING (year_month)
WHERE close_price IS NOT NULL AND list_price > 0 GROUP BY ALL
