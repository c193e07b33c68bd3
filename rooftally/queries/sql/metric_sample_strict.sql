SELECT row_id, close_price, list_price, original_list_price, living_area, price_ratio,
       close_to_original_list_ratio, price_per_sqft, days_on_market, yr_mo, listing_to_contract_days,
       contract_to_close_days, unified_school_district
FROM placed_sales WHERE metric_ready ORDER BY row_id LIMIT 10
