WITH attempts AS (
    SELECT *, feed = 'sold' AS is_sale FROM (FROM sales UNION ALL FROM listings)
    WHERE listing_key IS NOT NULL AND postal_code IS NOT NULL AND address IS NOT NULL
      AND listing_contract_date IS NOT NULL AND days_on_market >= 0
    QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY is_sale DESC, row_id DESC) = 1
), marked AS (
    SELECT *, row_number() OVER home AS place,
           NOT lag(is_sale) OVER home
           AND listing_contract_date::DATE - lag(listing_contract_date::DATE) OVER home
               <= lag(days_on_market) OVER home + 90 AS continues
    FROM attempts WINDOW home AS (PARTITION BY postal_code, address ORDER BY listing_contract_date, listing_key)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY postal_code, address ORDER BY place) AS spell FROM marked
)
SELECT first(listing_key ORDER BY place) AS first_listing_key, last(listing_key ORDER BY place) AS last_listing_key,
       count(*) AS listing_count, sum(days_on_market) AS cumulative_days_on_market,
       last(is_sale ORDER BY place) AS sold,
       last(if(is_sale AND close_price > 0, close_price, NULL) ORDER BY place)
           / first(if(original_list_price > 0, original_list_price, NULL) ORDER BY place) AS close_to_first_list_ratio
FROM numbered GROUP BY postal_code, address, spell
