WITH kept AS (
    SELECT county_or_parish, year_month, 12 * year(close_date) + month(close_date) AS number, close_price
    FROM sales WHERE close_date IS NOT NULL AND close_price > 0
),
months AS (
    SELECT county_or_parish, year_month, number, count(*) AS sale_count, median(close_price) AS median_close_price
    FROM kept GROUP BY ALL
)
SELECT county_or_parish, year_month, sale_count, median_close_price,
       (SELECT median(close_price) FROM kept AS k
        WHERE k.county_or_parish IS NOT DISTINCT FROM m.county_or_parish
          AND k.number BETWEEN m.number - 2 AND m.number) AS rolling_median_price,
       median_close_price / (SELECT e.median_close_price FROM months AS e WHERE e.number = m.number - 1
                             AND e.county_or_parish IS NOT DISTINCT FROM m.county_or_parish)
           AS ratio_to_previous_month,
       median_close_price / (SELECT e.median_close_price FROM months AS e WHERE e.number = m.number - 12
                             AND e.county_or_parish IS NOT DISTINCT FROM m.county_or_parish)
           AS ratio_to_previous_year,
       rate_30yr_fixed
FROM months AS m LEFT JOIN monthly_rates USING (year_month)
