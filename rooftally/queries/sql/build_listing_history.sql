WITH states AS (
    SELECT listing_key, row_id, mls_status, list_price, contract_status_change_date AS valid_from
    FROM listings WHERE listing_key IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY listing_key, valid_from)
), openings AS (
    SELECT * FROM states WINDOW in_order AS (PARTITION BY listing_key ORDER BY valid_from)
    QUALIFY row_number() OVER in_order = 1 OR mls_status IS DISTINCT FROM lag(mls_status) OVER in_order
         OR list_price IS DISTINCT FROM lag(list_price) OVER in_order
)
SELECT listing_key, (row_number() OVER in_order)::INTEGER AS version_number, row_id, mls_status, list_price,
       valid_from, lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM openings WINDOW in_order AS (PARTITION BY listing_key ORDER BY valid_from)
