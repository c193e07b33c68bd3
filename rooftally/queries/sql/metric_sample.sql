SELECT row_id, listing_key, property_type, property_sub_type, county_or_parish, close_date,
       purchase_contract_date, listing_contract_date, close_price, list_price, original_list_price, living_area,
       price_ratio, close_to_original_list_ratio, price_per_sqft, days_on_market, yr_mo,
       listing_to_contract_days, contract_to_close_days, unified_school_district
FROM placed_sales WHERE eligible ORDER BY row_id LIMIT 10
