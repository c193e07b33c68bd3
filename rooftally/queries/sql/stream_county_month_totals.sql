SELECT county_or_parish, year_month, count(*) AS sale_count, sum(close_price) AS sales_volume,
       avg(close_price) AS average_close_price, max(close_price) AS max_close_price
FROM (SELECT DISTINCT listing_key, if(listing_key IS NULL, row_id, NULL), county_or_parish, close_date,
                      year_month, close_price
      FROM sales WHERE close_date IS NOT NULL AND close_price > 0)
GROUP BY ALL
