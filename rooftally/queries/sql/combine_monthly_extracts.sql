WITH kept AS (
    SELECT feed, file_month, source_file, row_id,
           [if(cell IN ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, cell)
            FOR cell IN [listing_key, postal_code, list_price]] AS as_csv, property_type
    FROM records SEMI JOIN chosen USING (table_name, row_id)
    WHERE residential
)
SELECT feed, file_month, source_file, row_id, as_csv[1] AS listing_key, property_type, as_csv[2] AS postal_code,
       as_csv[3] AS list_price
FROM kept
