WITH labelled AS (
    SELECT unified_school_district,
           nullif(lower(regexp_replace(high_school_district, padding, '', 'g')), '') AS label,
           label = lower(regexp_replace(unified_school_district, padding, '', 'g')) AS agrees,
           count(*) OVER (PARTITION BY unified_school_district, label) AS uses
    FROM placed_sales, patterns WHERE unified_school_district IS NOT NULL
)
SELECT unified_school_district, count(*) AS sale_count, count(label) AS labelled_rows,
       count(*) FILTER (agrees) AS agreeing_rows,
       first(label ORDER BY uses DESC, label) FILTER (NOT agrees) AS top_other_label
FROM labelled GROUP BY ALL
