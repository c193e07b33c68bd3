SELECT segment, key_1, key_2, count(listing_key) AS transactions, median(close_price) AS median_close_price,
       avg(close_price) FILTER (segment = 'county') AS average_close_price,
       median(price_per_sqft) FILTER (segment <> 'office_pair') AS median_ppsf,
       median(days_on_market) AS median_days_on_market,
       median(price_ratio) FILTER (segment IN ('county', 'office_pair')) AS median_price_ratio
FROM segmented_sales
WHERE metric_ready AND segment NOT IN ('list_office', 'buyer_office') AND NOT (segment = 'county' AND key_1 IS NULL)
GROUP BY segment, key_1, key_2
