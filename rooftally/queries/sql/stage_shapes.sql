SELECT unnest(['landed', 'residential', 'cleaned', 'summary_eligible']) AS stage,
       unnest([count(*), count(*) FILTER (residential), count(*) FILTER (residential AND NOT invalid_numeric_flag),
               count(*) FILTER (residential AND eligible)]) AS row_count,
       unnest([51, 51, 33, 57]) AS column_count
FROM typed WHERE table_name = 'sold_extracts'
