WITH quartiles AS (
    SELECT *, quantile_cont(field_value, 0.25) OVER county AS q1, quantile_cont(field_value, 0.75) OVER county AS q3
    FROM key_values WINDOW county AS (PARTITION BY county_or_parish, field)
)
SELECT row_id, field, county_or_parish, field_value,
       q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
       outlying_values.row_id IS NOT NULL AS global_outlier
FROM quartiles LEFT JOIN outlying_values USING (row_id, field)
WHERE field_value < lower_bound OR field_value > upper_bound
