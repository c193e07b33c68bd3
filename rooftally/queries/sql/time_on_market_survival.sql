WITH homes AS (
    SELECT county_or_parish, days_on_market AS duration, feed = 'sold' AS sold
    FROM (FROM listings UNION ALL FROM sales) WHERE listing_key IS NOT NULL AND days_on_market >= 0
    QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY sold DESC, row_id DESC) = 1
),
steps AS (
    SELECT county_or_parish, duration, count(*) AS leaving, count(*) FILTER (sold) AS selling,
           sum(leaving) OVER (PARTITION BY county_or_parish ORDER BY duration DESC) AS remaining
    FROM homes GROUP BY county_or_parish, duration
)
SELECT county_or_parish, horizon_days, sum(if(duration >= horizon_days, leaving, 0))::BIGINT AS at_risk,
       sum(if(duration <= horizon_days, selling, 0))::BIGINT AS sold_by_then,
       product(if(duration <= horizon_days, 1 - selling / remaining, 1)) AS unsold_share
FROM steps, (SELECT unnest([7, 14, 30, 60, 90, 180]) AS horizon_days) GROUP BY ALL
