WITH starts AS (
    SELECT listing_key, county_or_parish, year_month AS started
    FROM listings WHERE listing_key IS NOT NULL AND listing_contract_date IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY listing_key)
),
ends AS (
    SELECT listing_key, strftime(min(day), '%Y-%m') AS ended
    FROM (SELECT listing_key, contract_status_change_date AS day FROM listings WHERE mls_status <> 'Active'
          UNION ALL SELECT listing_key, purchase_contract_date FROM sales
          UNION ALL SELECT listing_key, close_date FROM sales)
    GROUP BY listing_key
),
active AS (
    SELECT county_or_parish, year_month, count(*) AS active_listings
    FROM starts LEFT JOIN ends USING (listing_key), calendar
    WHERE year_month BETWEEN started AND '2026-05' AND (ended IS NULL OR ended > year_month) GROUP BY ALL
)
SELECT a.county_or_parish, a.year_month, active_listings, count(DISTINCT listing_key) AS closings,
       active_listings / nullif(closings, 0) AS months_of_supply
FROM active AS a
LEFT JOIN sales AS s ON s.county_or_parish IS NOT DISTINCT FROM a.county_or_parish AND s.year_month = a.year_month
GROUP BY a.county_or_parish, a.year_month, active_listings
