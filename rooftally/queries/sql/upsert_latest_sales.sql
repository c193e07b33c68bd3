SELECT listing_key, source_file, row_id, close_date, close_price
FROM typed WHERE feed = 'sold' AND listing_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listing_key
    ORDER BY contract_status_change_date DESC NULLS LAST, table_name = 'sold_revisions' DESC, row_id DESC) = 1
