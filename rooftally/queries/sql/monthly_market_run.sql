WITH taken AS (
    SELECT * FROM chosen
    WHERE feed = 'sold' AND residential AND file_month <= (SELECT least(sold, listing) FROM latest_months)
),
quartiles AS (
    SELECT quantile_cont(close_price, [0.25, 0.75]) AS p, quantile_cont(living_area, [0.25, 0.75]) AS a,
           quantile_cont(days_on_market, [0.25, 0.75]) AS d
    FROM taken
)
SELECT source_file, row_id, year_month, rate_30yr_fixed, close_price, price_per_sqft, unified_school_district
FROM taken LEFT JOIN monthly_rates USING (year_month) LEFT JOIN point_districts USING (longitude, latitude),
     quartiles
WHERE NOT invalid_numeric_flag
  AND (close_price BETWEEN p[1] - 1.5 * (p[2] - p[1]) AND p[2] + 1.5 * (p[2] - p[1])) IS NOT false
  AND (living_area BETWEEN a[1] - 1.5 * (a[2] - a[1]) AND a[2] + 1.5 * (a[2] - a[1])) IS NOT false
  AND (days_on_market BETWEEN d[1] - 1.5 * (d[2] - d[1]) AND d[2] + 1.5 * (d[2] - d[1])) IS NOT false
