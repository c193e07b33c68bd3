SELECT county_or_parish, unified_school_district, count(*) AS sale_count,
       median(price_per_sqft) AS district_median_ppsf, county_median_ppsf,
       district_median_ppsf / county_median_ppsf AS premium_ratio
FROM (SELECT *, median(price_per_sqft) OVER (PARTITION BY county_or_parish) AS county_median_ppsf
      FROM placed_sales WHERE close_price > 0 AND living_area > 0 AND county_or_parish IS NOT NULL)
WHERE unified_school_district IS NOT NULL
GROUP BY county_or_parish, unified_school_district, county_median_ppsf
