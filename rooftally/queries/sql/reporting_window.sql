WITH ends AS (
    SELECT as_of, cap_rule,
           CASE WHEN cap_rule = 'none' THEN completed
                WHEN cap_rule = 'sold' AND sold IS NOT NULL THEN least(completed, sold)
                WHEN sold IS NOT NULL AND listing IS NOT NULL THEN least(completed, sold, listing) END AS end_month
    FROM (VALUES ('2025-01-15', '202412'), ('2026-07-15', '202606'), ('2026-10-01', '202609'))
             AS days(as_of, completed),
         (VALUES ('none'), ('sold'), ('both')) AS rules(cap_rule), latest_months
)
SELECT as_of, cap_rule, file_month, end_month FROM ends JOIN calendar ON file_month <= end_month
