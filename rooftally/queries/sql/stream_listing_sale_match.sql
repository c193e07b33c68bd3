SELECT l.row_id AS listing_row_id, s.row_id AS sold_row_id, listing_key,
       floor((epoch(s.close_date) - epoch(l.listing_contract_date)) / 86400)::BIGINT AS days_to_close,
       CASE WHEN l.list_price > 0 THEN s.close_price / l.list_price END AS price_ratio
FROM listings AS l JOIN sales AS s USING (listing_key) WHERE days_to_close BETWEEN 0 AND 365
