WITH files AS (
    SELECT file_month, source_file, table_name = 'sold_revisions' AS filled, count(*) AS row_count,
           count(latitude + longitude) AS rows_with_coordinates, sum(close_price) AS close_price_total
    FROM typed WHERE feed = 'sold' AND file_month IS NOT NULL GROUP BY ALL
)
SELECT file_month, source_file, row_count,
       (sum(row_count) OVER (PARTITION BY file_month) - row_count)::BIGINT AS replaced_rows,
       rows_with_coordinates, close_price_total
FROM files QUALIFY row_number() OVER (PARTITION BY file_month ORDER BY filled DESC) = 1
