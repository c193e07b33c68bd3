WITH cuts AS (
    SELECT county_or_parish, year_month AS listing_month,
           100 * (1 - min(list_price) OVER listing / original_list_price) AS cut
    FROM listings
    WHERE listing_key IS NOT NULL AND year_month IS NOT NULL AND original_list_price > 0 AND list_price > 0
    WINDOW listing AS (PARTITION BY listing_key)
    QUALIFY row_id = min(row_id) OVER listing
)
SELECT county_or_parish, listing_month, count(*) AS listings, count(*) FILTER (cut > 0) AS reduced_listings,
       100.0 * reduced_listings / count(*) AS reduced_percent, median(cut) FILTER (cut > 0) AS median_cut_percent
FROM cuts GROUP BY county_or_parish, listing_month
