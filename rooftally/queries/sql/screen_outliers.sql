WITH quartiles AS (
    SELECT quantile_cont(close_price, [0.25, 0.75]) AS p, quantile_cont(living_area, [0.25, 0.75]) AS a,
           quantile_cont(days_on_market, [0.25, 0.75]) AS d
    FROM period_sales
)
SELECT source_file, row_id, close_price, living_area, days_on_market,
       invalid_numeric_flag AS invalid_business_rule_flag,
       coalesce(close_price NOT BETWEEN p[1] - 1.5 * (p[2] - p[1]) AND p[2] + 1.5 * (p[2] - p[1]), false)
           AS close_price_iqr_outlier_flag,
       coalesce(living_area NOT BETWEEN a[1] - 1.5 * (a[2] - a[1]) AND a[2] + 1.5 * (a[2] - a[1]), false)
           AS living_area_iqr_outlier_flag,
       coalesce(days_on_market NOT BETWEEN d[1] - 1.5 * (d[2] - d[1]) AND d[2] + 1.5 * (d[2] - d[1]), false)
           AS days_on_market_iqr_outlier_flag,
       close_price_iqr_outlier_flag OR living_area_iqr_outlier_flag OR days_on_market_iqr_outlier_flag
           AS any_iqr_outlier_flag,
       any_iqr_outlier_flag OR invalid_numeric_flag AS remove_from_analysis_flag
FROM period_sales, quartiles
