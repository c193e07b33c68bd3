WITH latest AS (
    SELECT * FROM typed
    WHERE file_month IS NOT NULL AND residential AND listing_key IS NOT NULL
      AND NOT (table_name = 'sold_extracts' AND file_month IN (FROM revised_months))
    QUALIFY row_number() OVER (PARTITION BY feed, listing_key ORDER BY file_month DESC, row_id DESC) = 1
), compared AS (
    SELECT listing_key, l.mls_status, l.source_file AS listing_file, s.source_file AS sold_file, nullif(concat_ws(',',
               if(l.county_or_parish <> s.county_or_parish, 'county_or_parish', NULL),
               if(l.postal_code <> s.postal_code, 'postal_code', NULL),
               if(l.property_sub_type <> s.property_sub_type, 'property_sub_type', NULL),
               if(l.listing_contract_date <> s.listing_contract_date, 'listing_contract_date', NULL),
               if(l.original_list_price <> s.original_list_price, 'original_list_price', NULL),
               if(l.living_area <> s.living_area, 'living_area', NULL),
               if(l.bedrooms_total <> s.bedrooms_total, 'bedrooms_total', NULL),
               if(l.bathrooms_total_integer <> s.bathrooms_total_integer, 'bathrooms_total_integer', NULL)
           ), '') AS differing_fields
    FROM (FROM latest WHERE feed = 'listing') l FULL JOIN (FROM latest WHERE feed = 'sold') s USING (listing_key)
)
SELECT listing_key,
       CASE WHEN listing_file IS NULL THEN 'sale_without_listing'
            WHEN sold_file IS NULL AND mls_status = 'Closed' THEN 'closed_without_sale'
            WHEN sold_file IS NULL THEN 'listing_only'
            WHEN differing_fields IS NULL THEN 'matched' ELSE 'conflict' END AS finding,
       listing_file, sold_file, differing_fields
FROM compared
