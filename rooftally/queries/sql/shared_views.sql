-- What several statements share. Each statement is run with these in front of it.
WITH RECURSIVE
patterns AS (
    SELECT '[\t-\r\x{85}\p{Z}]+' AS spaces,
           '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$' AS padding
),
-- The three extract tables as one, then typed. Date and number columns are picked by the end of their name.
landed AS NOT MATERIALIZED (
    SELECT 'sold_extracts' AS table_name, 'sold' AS feed, *,
           regexp_extract(source_file, '^Sold(\d{4}(0[1-9]|1[0-2]))\.csv$', 1) AS named_month
    FROM sold_extracts
    UNION ALL BY NAME
    SELECT 'sold_revisions' AS table_name, 'sold' AS feed, *,
           regexp_extract(source_file, '^Sold(\d{4}(0[1-9]|1[0-2]))_filled\.csv$', 1) AS named_month
    FROM sold_revisions
    UNION ALL BY NAME
    SELECT 'listing_extracts' AS table_name, 'listing' AS feed, *,
           regexp_extract(source_file, '^Listing(\d{4}(0[1-9]|1[0-2]))\.csv$', 1) AS named_month
    FROM listing_extracts
),
records AS NOT MATERIALIZED (
    SELECT * EXCLUDE (named_month), nullif(named_month, '') AS file_month,
           coalesce(regexp_full_match(property_type, '[\t-\r\x{85}\p{Z}]*Residential[\t-\r\x{85}\p{Z}]*'), false)
               AS residential
    FROM landed
),
unpadded AS NOT MATERIALIZED (
    SELECT COLUMNS(lambda c:
               NOT regexp_matches(c, '(_date|_price|_area|_acres|_total|_integer|_market|_built|itude)$')),
           regexp_replace(COLUMNS('(_date|_price|_area|_acres|_total|_integer|_market|_built|itude)$'),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS '\0'
    FROM records
),
parsed AS NOT MATERIALIZED (
    SELECT COLUMNS(lambda c:
               NOT regexp_matches(c, '(_date|_price|_area|_acres|_total|_integer|_market|_built|itude)$')),
           nullif(nullif(try_cast(
               regexp_extract(COLUMNS('(_price|_area|_acres|_total|_integer|_market|_built|itude)$'),
                              '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE), 'inf'), '-inf') AS '\0',
           CASE WHEN COLUMNS('_date$') NOT LIKE '0000%' THEN try_cast(
               regexp_extract(COLUMNS('_date$'), '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$')
               AS TIMESTAMP) END AS '\0'
    FROM unpadded
),
typed AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN list_price > 0 THEN close_price / list_price END AS price_ratio,
           CASE WHEN original_list_price > 0 THEN close_price / original_list_price END
               AS close_to_original_list_ratio,
           CASE WHEN living_area > 0 THEN close_price / living_area END AS price_per_sqft,
           strftime(close_date, '%Y-%m') AS yr_mo,
           strftime(CASE feed WHEN 'sold' THEN close_date ELSE listing_contract_date END, '%Y-%m') AS year_month,
           floor((epoch(purchase_contract_date) - epoch(listing_contract_date)) / 86400)::BIGINT
               AS listing_to_contract_days,
           floor((epoch(close_date) - epoch(purchase_contract_date)) / 86400)::BIGINT AS contract_to_close_days,
           coalesce(listing_contract_date > close_date, false) AS listing_after_close_flag,
           coalesce(purchase_contract_date > close_date, false) AS purchase_after_close_flag,
           coalesce(purchase_contract_date < listing_contract_date, false) AS negative_timeline_flag,
           latitude IS NULL OR longitude IS NULL AS missing_coordinate_flag,
           coalesce(latitude = 0 OR longitude = 0, false) AS zero_coordinate_flag,
           coalesce(longitude > 0, false) AS positive_longitude_flag,
           coalesce(latitude < 32 OR latitude > 42.5 OR longitude < -125 OR longitude > -114, false)
               AS implausible_coordinate_flag,
           coalesce(close_price <= 0 OR living_area <= 0 OR days_on_market < 0 OR bedrooms_total < 0
                    OR bathrooms_total_integer < 0, false) AS invalid_numeric_flag,
           coalesce(longitude < 0 AND latitude <> 0, false) AS placeable,
           latitude BETWEEN 32 AND 42.5 AND longitude BETWEEN -125 AND -114 AS in_region,
           coalesce(close_price > 0 AND list_price > 0 AND original_list_price > 0 AND living_area > 0
                    AND days_on_market >= 0, false) AS metric_ready,
           coalesce(close_price IS NOT NULL AND list_price > 0 AND original_list_price > 0 AND living_area > 0
                    AND days_on_market >= 0 AND listing_contract_date <= purchase_contract_date
                    AND purchase_contract_date <= close_date, false) AS eligible,
           nullif(lower(trim(regexp_replace(unparsed_address, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ')), '')
               AS address
    FROM parsed
),
sales AS NOT MATERIALIZED (SELECT * FROM typed WHERE table_name = 'sold_extracts' AND residential),
listings AS NOT MATERIALIZED (SELECT * FROM typed WHERE table_name = 'listing_extracts' AND residential),
sold_cells AS NOT MATERIALIZED (
    SELECT row_id, column_name, cell
    FROM (SELECT * EXCLUDE (source_file, landed_at) FROM sold_extracts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
),
sold_columns AS (
    SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (row_id, source_file, landed_at) FROM sold_extracts)
),
missing_cells AS (
    SELECT column_name, count(row_id) - count(cell) AS missing_count, count(row_id) AS row_count,
           100.0 * missing_count / nullif(row_count, 0) AS missing_percent
    FROM sold_columns
    LEFT JOIN (SELECT * FROM sold_cells WHERE row_id IN (SELECT row_id FROM sales)) USING (column_name)
    GROUP BY column_name
),

-- The monthly files that a load chooses.
revised_months AS (
    SELECT DISTINCT file_month FROM records WHERE table_name = 'sold_revisions' AND file_month IS NOT NULL
),
latest_months AS (
    SELECT max(file_month) FILTER (feed = 'sold') AS sold, max(file_month) FILTER (feed = 'listing') AS listing
    FROM records
),
chosen AS NOT MATERIALIZED (
    SELECT * FROM typed
    WHERE file_month BETWEEN '202401' AND '202606'
      AND NOT (table_name = 'sold_extracts' AND file_month IN (FROM revised_months))
),
period_sales AS NOT MATERIALIZED (
    SELECT * FROM chosen WHERE feed = 'sold' AND residential AND file_month <= '202605'
),
calendar AS (
    SELECT strftime(day, '%Y%m') AS file_month, strftime(day, '%Y-%m') AS year_month
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) AS days(day)
),

-- Mortgage rates.
weekly_rates AS (
    SELECT try_cast(regexp_extract(regexp_replace(observation_date, padding, '', 'g'),
                    '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$') AS TIMESTAMP) AS observed,
           try_cast(regexp_extract(regexp_replace(rate_30yr, padding, '', 'g'),
                    '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS rate
    FROM mortgage_rates, patterns
),
monthly_rates AS (
    SELECT strftime(observed, '%Y-%m') AS year_month, count(rate) AS observations, avg(rate) AS rate_30yr_fixed
    FROM weekly_rates WHERE observed IS NOT NULL GROUP BY ALL
),

-- The interquartile-range screen.
key_fields AS (SELECT unnest(['close_price', 'living_area', 'days_on_market']) AS field),
key_values AS (
    SELECT row_id, county_or_parish, unnest(['close_price', 'living_area', 'days_on_market']) AS field,
           unnest([close_price, living_area, days_on_market]) AS field_value
    FROM sales
),
fences AS (
    SELECT field, quantile_cont(field_value, 0.25) AS q1, quantile_cont(field_value, 0.75) AS q3,
           q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower_bound, q3 + 1.5 * iqr AS upper_bound
    FROM key_fields LEFT JOIN key_values USING (field) GROUP BY field
),
outlying_values AS (
    SELECT row_id, field FROM key_values JOIN fences USING (field)
    WHERE field_value < lower_bound OR field_value > upper_bound
),
screened_sales AS NOT MATERIALIZED (
    SELECT * FROM sales WHERE NOT invalid_numeric_flag AND row_id NOT IN (SELECT row_id FROM outlying_values)
),

-- Districts, by testing each point against every edge at its latitude.
editions AS (
    SELECT file_name, document, coalesce(document ->> '$.crs.properties.name', 'EPSG:4326') AS crs
    FROM (SELECT file_name, try_cast(content AS JSON) AS document FROM boundary_files)
    WHERE (document ->> '$.type') = 'FeatureCollection'
),
edition_features AS (
    SELECT file_name, (place - 1)::INTEGER AS feature_index,
           feature ->> '$.properties.DistrictName' AS district_name,
           feature ->> '$.properties.DistrictType' AS district_type, crs,
           CASE feature ->> '$.geometry.type'
               WHEN 'Polygon' THEN [try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN try_cast(feature -> '$.geometry.coordinates' AS DOUBLE[][][][])
           END AS polygons
    FROM (SELECT file_name, crs, unnest(features) AS feature, generate_subscripts(features, 1) AS place
          FROM (SELECT file_name, crs, json_extract(document, '$.features[*]') AS features FROM editions))
),
district_edges AS (
    SELECT feature_id, district_name, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2,
           least(y1, y2) AS south, greatest(y1, y2) AS north
    FROM (SELECT feature_id, district_name, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
          FROM (SELECT feature_id, district_name, unnest(flatten(polygons)) AS ring
                FROM school_districts WHERE district_type = 'Unified'))
),
containments AS (
    SELECT x AS longitude, y AS latitude, feature_id, district_name
    FROM (SELECT DISTINCT longitude AS x, latitude AS y FROM typed WHERE placeable)
    JOIN district_edges ON y BETWEEN south AND north
    GROUP BY ALL
    HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
       AND NOT bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
),
point_districts AS (
    SELECT longitude, latitude, first(district_name ORDER BY feature_id) AS unified_school_district
    FROM containments GROUP BY ALL
),
placed_sales AS NOT MATERIALIZED (SELECT * FROM sales LEFT JOIN point_districts USING (longitude, latitude)),

-- Market segments.
segmented_sales AS NOT MATERIALIZED (
    SELECT unnest(['county', 'property', 'area', 'list_office', 'buyer_office', 'office_pair', 'district'])
               AS segment,
           unnest([county_or_parish, property_type, county_or_parish, list_office_name, buyer_office_name,
                   list_office_name, unified_school_district]) AS key_1,
           unnest([NULL, property_sub_type, mls_area_major, NULL, NULL, buyer_office_name, NULL]) AS key_2, *
    FROM placed_sales
),
segment_summaries AS (
    SELECT segment, key_1, key_2, count(listing_key) AS transactions,
           median(close_price) AS median_close_price, avg(close_price) AS average_close_price,
           median(price_ratio) AS median_price_ratio,
           median(close_to_original_list_ratio) AS median_close_to_original_list_ratio,
           median(price_per_sqft) AS median_ppsf, median(days_on_market) AS median_days_on_market,
           median(listing_to_contract_days) AS median_listing_to_contract_days,
           median(contract_to_close_days) AS median_contract_to_close_days
    FROM segmented_sales WHERE eligible GROUP BY ALL
)
