WITH once AS (
    SELECT row_id, postal_code, address, close_date::DATE AS day, close_price FROM sales
    WHERE postal_code IS NOT NULL AND address IS NOT NULL AND close_date IS NOT NULL AND close_price > 0
    QUALIFY row_id = max(row_id) OVER (PARTITION BY postal_code, address, day)
)
SELECT row_id, lag(row_id) OVER home AS previous_row_id, postal_code, day - lag(day) OVER home AS holding_days,
       close_price / lag(close_price) OVER home AS resale_ratio
FROM once WINDOW home AS (PARTITION BY postal_code, address ORDER BY day)
QUALIFY previous_row_id IS NOT NULL
