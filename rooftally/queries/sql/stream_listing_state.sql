SELECT listing_key, row_id, mls_status, list_price, count(*) OVER listing AS record_count,
       max(list_price) FILTER (list_price > 0) OVER listing AS highest_list_price,
       min(list_price) FILTER (list_price > 0) OVER listing AS lowest_list_price
FROM listings WHERE listing_key IS NOT NULL
WINDOW listing AS (PARTITION BY listing_key)
QUALIFY row_number() OVER (listing ORDER BY contract_status_change_date DESC NULLS LAST, row_id DESC) = 1
