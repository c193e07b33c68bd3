WITH cells AS (
    SELECT row_id, column_name, regexp_replace(cell, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS text
    FROM sold_cells
),
counts AS (
    SELECT column_name, count(row_id) AS row_count, row_count - count(text) AS null_count,
           count(*) FILTER (regexp_full_match(text, '[+-]?\d+')) AS whole_count,
           count(*) FILTER (regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                            AND isfinite(try_cast(text AS DOUBLE))) AS number_count,
           count(*) FILTER (regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                            AND year(try_cast(text AS TIMESTAMP)) > 0) AS date_count,
           count(text) - number_count - date_count AS other_count
    FROM sold_columns LEFT JOIN cells USING (column_name) GROUP BY column_name
)
SELECT column_name,
       CASE WHEN date_count + other_count > 0 THEN 'string'
            WHEN row_count > 0 AND whole_count = row_count THEN 'bigint' ELSE 'double' END AS data_type,
       null_count, number_count, date_count, other_count
FROM counts
