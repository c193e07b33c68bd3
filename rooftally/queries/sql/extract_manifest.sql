SELECT table_name, source_file, feed,
       CASE WHEN file_month IS NULL THEN 'stray' WHEN table_name = 'sold_revisions' THEN 'filled' ELSE 'base' END
           AS variant,
       file_month, row_count, last_landed_at,
       file_month IS NOT NULL AND NOT (table_name = 'sold_extracts' AND file_month IN (FROM revised_months))
           AS chosen
FROM (SELECT table_name, source_file, feed, file_month, count(*) AS row_count, max(landed_at) AS last_landed_at
      FROM records GROUP BY ALL)
