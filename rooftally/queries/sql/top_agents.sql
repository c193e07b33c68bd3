WITH once AS (
    SELECT *, nullif(lower(regexp_replace(list_agent_email, padding, '', 'g')), '') AS agent_email
    FROM sales, patterns QUALIFY listing_key IS NULL OR row_id = max(row_id) OVER (PARTITION BY listing_key)
)
SELECT year(close_date)::INTEGER AS close_year,
       (row_number() OVER (PARTITION BY close_year ORDER BY sum(close_price) DESC, agent_email))::INTEGER
           AS agent_rank,
       agent_email, count(*) AS sale_count, sum(close_price) AS sales_volume,
       count(DISTINCT county_or_parish) AS counties
FROM once WHERE close_date IS NOT NULL AND close_price > 0 AND agent_email IS NOT NULL
GROUP BY close_year, agent_email QUALIFY agent_rank <= 100
