SELECT file_month, source_file, row_id, listing_key, close_price FROM typed
WHERE feed = 'sold' AND residential AND file_month IS NOT NULL
  AND (table_name = 'sold_revisions' OR file_month NOT IN (FROM revised_months))
