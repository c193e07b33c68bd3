WITH offices AS (
    SELECT county_or_parish, list_office_name, count(*) AS sale_count, sum(close_price) AS sales_volume,
           100 * sales_volume / sum(sales_volume) OVER (PARTITION BY county_or_parish) AS share_percent
    FROM sales WHERE close_price > 0 AND county_or_parish IS NOT NULL AND list_office_name IS NOT NULL
    GROUP BY county_or_parish, list_office_name
)
SELECT county_or_parish,
       (row_number() OVER (PARTITION BY county_or_parish ORDER BY sales_volume DESC, list_office_name))::INTEGER
           AS office_rank,
       list_office_name, sale_count, sales_volume, share_percent,
       sum(share_percent ^ 2) OVER (PARTITION BY county_or_parish) AS county_concentration
FROM offices QUALIFY office_rank <= 5
