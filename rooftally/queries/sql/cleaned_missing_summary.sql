WITH cleaned AS (
    SELECT listing_key, property_type, 'filled' AS property_sub_type, 'filled' AS county_or_parish,
           'filled' AS city, 'filled' AS state_or_province, 'filled' AS postal_code, mls_area_major,
           unparsed_address, public_remarks,
           COLUMNS('(_date|_price|_area|_acres|_total|_integer|_market|_built|itude|_flag)$')
    FROM sales WHERE NOT invalid_numeric_flag
)
SELECT column_name, missing_count,
       100.0 * missing_count / (SELECT nullif(count(*), 0) FROM cleaned) AS missing_percent
FROM (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM cleaned)
UNPIVOT (missing_count FOR column_name IN (COLUMNS(*)))
