WITH versions AS (
    SELECT table_name, file_month, listing_key, close_price, latitude, longitude FROM typed
    WHERE feed = 'sold' AND listing_key IS NOT NULL AND file_month IN (FROM revised_months)
      AND file_month IN (SELECT file_month FROM records WHERE table_name = 'sold_extracts')
    QUALIFY row_id = max(row_id) OVER (PARTITION BY table_name, file_month, listing_key)
)
SELECT file_month, listing_key,
       CASE WHEN base.table_name IS NULL THEN 'added' WHEN filled.table_name IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       base.close_price AS old_close_price, filled.close_price AS new_close_price,
       base.latitude AS old_latitude, filled.latitude AS new_latitude,
       base.longitude AS old_longitude, filled.longitude AS new_longitude
FROM (FROM versions WHERE table_name = 'sold_extracts') AS base
FULL JOIN (FROM versions WHERE table_name = 'sold_revisions') AS filled USING (file_month, listing_key)
WHERE change_type <> 'changed' OR old_close_price IS DISTINCT FROM new_close_price
   OR old_latitude IS DISTINCT FROM new_latitude OR old_longitude IS DISTINCT FROM new_longitude
