WITH starts AS (
    SELECT listing_key, county_or_parish, year_month AS listing_month, listing_contract_date AS listed
    FROM listings WHERE listing_key IS NOT NULL AND listing_contract_date IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY listing_key)
),
outcomes AS (
    SELECT *, (SELECT min(close_date) FROM sales
               WHERE sales.listing_key = starts.listing_key AND close_date >= listed) AS closed
    FROM starts
)
SELECT county_or_parish, listing_month, count(*) AS listings, count(closed) AS closed_listings,
       100.0 * count(closed) / count(*) AS closed_percent,
       median(floor((epoch(closed) - epoch(listed)) / 86400)) AS median_days_to_close
FROM outcomes GROUP BY ALL
