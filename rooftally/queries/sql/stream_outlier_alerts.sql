WITH counties AS (
    SELECT county_or_parish, quantile_cont(close_price, 0.25) AS low, quantile_cont(close_price, 0.75) AS high
    FROM sales GROUP BY ALL
),
bounded AS (
    SELECT row_id, county_or_parish, list_price,
           coalesce(low - 1.5 * (high - low), fences.lower_bound) AS lower_bound,
           coalesce(high + 1.5 * (high - low), fences.upper_bound) AS upper_bound
    FROM listings LEFT JOIN counties USING (county_or_parish), fences WHERE field = 'close_price'
)
SELECT *, if(list_price < lower_bound, 'low', 'high') AS direction
FROM bounded WHERE list_price < lower_bound OR list_price > upper_bound
