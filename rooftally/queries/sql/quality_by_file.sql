SELECT source_file, count(*) AS row_count, count(nullif(COLUMNS('(.*)_flag$'), false)) AS '\1',
       count(*) FILTER (has_problem) AS any_problem, count(*) FILTER (repeats) AS repeated_key
FROM (SELECT *, greatest(*COLUMNS('_flag$')) AS has_problem,
             listing_key IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY listing_key) AS repeats
      FROM sales)
GROUP BY source_file
