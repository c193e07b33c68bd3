SELECT feed, source_file, count(DISTINCT source_file) AS files_used, count(*) AS rows_loaded,
       count(*) FILTER (residential) AS rows_kept, rows_loaded - rows_kept AS rows_removed,
       100.0 * rows_kept / rows_loaded AS kept_percent
FROM chosen GROUP BY GROUPING SETS ((feed, source_file), (feed))
