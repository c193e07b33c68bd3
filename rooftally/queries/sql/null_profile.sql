SELECT column_name, missing_count, missing_percent, 10 * missing_count > 9 * row_count AS above_90_percent,
       (row_number() OVER (ORDER BY missing_count DESC, column_name))::INTEGER AS missing_rank
FROM missing_cells
