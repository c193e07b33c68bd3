WITH cells AS (
    SELECT feed, file_month, field, x
    FROM (SELECT feed, file_month, close_price, list_price, original_list_price, living_area, lot_size_acres,
                 bedrooms_total, bathrooms_total_integer, days_on_market, year_built
          FROM (FROM sales UNION ALL FROM listings) WHERE file_month IS NOT NULL)
    UNPIVOT INCLUDE NULLS (x FOR field IN (COLUMNS(* EXCLUDE (feed, file_month))))
    WHERE feed = 'sold' OR field <> 'close_price'
), samples AS (
    SELECT feed, file_month, field, lag(file_month) OVER in_order AS previous_month,
           coalesce(list(x) FILTER (x IS NOT NULL), []) AS ours, lag(ours) OVER in_order AS theirs
    FROM cells GROUP BY feed, file_month, field WINDOW in_order AS (PARTITION BY feed, field ORDER BY file_month)
), distances AS (
    SELECT feed, file_month, field, previous_month, len(ours) AS value_count, len(theirs) AS previous_value_count,
           if(len(ours) * len(theirs) = 0, NULL, list_max([
               abs(len([v FOR v IN ours IF v <= x]) / len(ours) - len([v FOR v IN theirs IF v <= x]) / len(theirs))
               FOR x IN list_distinct(ours || theirs)])) AS ks_distance
    FROM samples WHERE previous_month IS NOT NULL
)
SELECT *, coalesce(ks_distance > 1.95 * sqrt(1 / value_count + 1 / previous_value_count),
                   (value_count = 0) <> (previous_value_count = 0)) AS drifted
FROM distances
