WITH counts AS (
    SELECT count(*) AS rows_before, (SELECT count(*) FROM screened_sales) AS rows_after,
           count(*) FILTER (invalid_numeric_flag) AS invalid_rows,
           (SELECT count(DISTINCT row_id) FROM outlying_values) AS outlier_rows
    FROM sales
),
medians AS (
    SELECT field, median(field_value) AS median_before_filtering,
           median(field_value) FILTER (row_id IN (SELECT row_id FROM screened_sales)) AS median_after_filtering
    FROM key_fields LEFT JOIN key_values USING (field) GROUP BY field
)
SELECT medians.*, median_after_filtering - median_before_filtering AS median_change,
       rows_before, rows_after, rows_before - rows_after AS rows_removed, invalid_rows, outlier_rows
FROM medians, counts
