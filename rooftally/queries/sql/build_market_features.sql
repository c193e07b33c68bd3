SELECT source_file, row_id, price_ratio, close_to_original_list_ratio, price_per_sqft, days_on_market, yr_mo,
       listing_to_contract_days, contract_to_close_days, unified_school_district
FROM period_sales LEFT JOIN point_districts USING (longitude, latitude)
