SELECT row_id,
       CASE WHEN COLUMNS(* EXCLUDE (row_id))
                 NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan', 'None')
            THEN COLUMNS(* EXCLUDE (row_id)) END AS '\0'
FROM (SELECT row_id, listing_key, property_type, postal_code, unparsed_address, list_office_name, close_price,
             public_remarks
      FROM records WHERE table_name = 'sold_extracts' AND residential)
