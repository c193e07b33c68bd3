WITH names AS (
    SELECT ['close_price', 'list_price', 'original_list_price', 'living_area', 'lot_size_acres', 'bedrooms_total',
            'bathrooms_total_integer', 'days_on_market', 'year_built'] AS fields
),
cells AS (
    SELECT unnest(fields) AS field,
           unnest([close_price, list_price, original_list_price, living_area, lot_size_acres, bedrooms_total,
                   bathrooms_total_integer, days_on_market, year_built]) AS v
    FROM names LEFT JOIN sales ON true
)
SELECT field, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, median(v) AS median_value,
       quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99
FROM cells GROUP BY field
