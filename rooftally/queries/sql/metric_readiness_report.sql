SELECT count(*) AS row_count, count(*) - count(price_ratio) AS null_price_ratio,
       count(*) - count(close_to_original_list_ratio) AS null_close_to_original_list_ratio,
       count(*) - count(price_per_sqft) AS null_price_per_sqft,
       count(*) - count(listing_to_contract_days) AS null_listing_to_contract_days,
       count(*) - count(contract_to_close_days) AS null_contract_to_close_days,
       count(*) FILTER (metric_ready) AS strict_rows, count(*) FILTER (eligible) AS eligible_rows,
       count(*) FILTER (metric_ready AND eligible) AS both_rows
FROM sales
