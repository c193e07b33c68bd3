SELECT (SELECT least('202606', sold) FROM latest_months) AS end_month,
       count(DISTINCT source_file) AS files_used, count(*) AS rows_loaded,
       count(*) FILTER (residential) AS residential_rows,
       100.0 * residential_rows / rows_loaded AS residential_percent,
       avg(close_price) FILTER (residential) AS average_close_price,
       median(close_price) FILTER (residential) AS median_close_price,
       100 * avg((close_price > list_price)::INTEGER) FILTER (residential AND list_price > 0) AS above_list_percent,
       100 * avg((close_price < list_price)::INTEGER) FILTER (residential AND list_price > 0) AS below_list_percent,
       100 * avg((close_price = list_price)::INTEGER) FILTER (residential AND list_price > 0) AS at_list_percent,
       count(*) FILTER (residential AND close_date < listing_contract_date) AS closed_before_listed
FROM chosen WHERE feed = 'sold'
