SELECT year_month, lag_months, count(*) AS sale_count,
       100.0 * sum(sale_count) OVER (PARTITION BY year_month ORDER BY lag_months)
             / sum(sale_count) OVER (PARTITION BY year_month) AS reported_percent
FROM (SELECT listing_key, year_month,
             min(date_diff('month', close_date, strptime(file_month, '%Y%m')))::INTEGER AS lag_months
      FROM sales WHERE listing_key IS NOT NULL AND close_date IS NOT NULL AND file_month IS NOT NULL GROUP BY ALL)
GROUP BY year_month, lag_months
