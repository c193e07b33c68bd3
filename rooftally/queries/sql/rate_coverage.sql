WITH rated AS (
    SELECT * FROM typed LEFT JOIN monthly_rates USING (year_month)
    WHERE residential AND table_name <> 'sold_revisions'
)
SELECT feed, count(row_id) AS row_count, row_count - count(rate_30yr_fixed) AS null_rate_rows,
       row_count - count(year_month) AS undated_rows,
       if(sum(null_rate_rows) OVER () = 0, 'passed', 'warning') AS verdict
FROM (VALUES ('sold'), ('listing')) AS feeds(feed) LEFT JOIN rated USING (feed) GROUP BY feed
