SELECT county_or_parish, year_month, count(DISTINCT listing_key) FILTER (feed = 'listing') AS new_listings,
       count(DISTINCT listing_key) FILTER (feed = 'sold') AS closings,
       closings / nullif(new_listings, 0) AS closings_per_listing
FROM (FROM listings UNION ALL FROM sales)
WHERE listing_key IS NOT NULL AND year_month IS NOT NULL GROUP BY county_or_parish, year_month
