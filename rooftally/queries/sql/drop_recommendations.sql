SELECT column_name, missing_count, missing_percent,
       CASE WHEN column_name IN ('close_price', 'list_price', 'original_list_price', 'living_area',
                                 'lot_size_acres', 'bedrooms_total', 'bathrooms_total_integer', 'days_on_market',
                                 'year_built', 'close_date', 'listing_contract_date', 'county_or_parish', 'city',
                                 'property_type')
            THEN 'Retain core field' ELSE 'Consider dropping' END AS drop_recommendation
FROM missing_cells WHERE 10 * missing_count > 9 * row_count
