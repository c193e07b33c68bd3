WITH runs AS (
    SELECT run FROM generate_series(DATE '2024-02-01', DATE '2026-07-01', INTERVAL 1 MONTH) AS months(run)
), seen AS (
    SELECT run, residential, county_or_parish, year_month, close_price
    FROM typed JOIN runs ON landed_at < run + INTERVAL 14 DAY AND file_month < strftime(run, '%Y%m')
    WHERE feed = 'sold' AND file_month >= '202401'
    QUALIFY table_name = max(table_name) OVER (PARTITION BY run, file_month)
), figures AS (
    SELECT run, county_or_parish, year_month, count(*) AS sales, median(close_price) AS price
    FROM seen WHERE residential AND year_month IS NOT NULL AND close_price > 0 GROUP BY ALL
)
SELECT strftime(run, '%Y-%m') AS run_month, county_or_parish, year_month,
       coalesce(max(sales) FILTER (own), 0) AS sale_count, max(price) FILTER (own) AS median_close_price,
       coalesce(max(sales) FILTER (NOT own), 0) AS previous_sale_count,
       max(price) FILTER (NOT own) AS previous_median_close_price
FROM (SELECT *, true AS own FROM figures
      UNION ALL SELECT * REPLACE (run + INTERVAL 1 MONTH AS run), false FROM figures)
WHERE run IN (FROM runs) GROUP BY ALL
