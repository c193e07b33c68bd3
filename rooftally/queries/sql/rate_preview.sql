SELECT feed, if(feed = 'sold', close_date, listing_contract_date) AS record_date, year_month,
       if(feed = 'sold', close_price, list_price) AS price, rate_30yr_fixed
FROM typed LEFT JOIN monthly_rates USING (year_month)
WHERE residential AND table_name <> 'sold_revisions'
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY row_id) <= 5
