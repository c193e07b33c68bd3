SELECT source_file, row_id, close_date, close_price,
       coalesce(county_or_parish, 'Unknown') AS county_or_parish, coalesce(city, 'Unknown') AS city,
       coalesce(property_sub_type, 'Unknown') AS property_sub_type,
       coalesce(state_or_province, 'Unknown') AS state_or_province,
       coalesce(postal_code, 'Unknown') AS postal_code, COLUMNS('_flag$')
FROM period_sales WHERE NOT invalid_numeric_flag
