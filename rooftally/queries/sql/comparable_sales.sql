WITH kept AS (
    SELECT row_id, close_date::DATE AS day, radians(latitude) AS north, radians(longitude) AS east, price_per_sqft
    FROM sales WHERE close_date IS NOT NULL AND close_price > 0 AND living_area > 0 AND in_region
),
pairs AS (
    SELECT a.row_id, b.row_id AS comparable_row_id, b.price_per_sqft AS comparable_ppsf,
           round(2 * 6371000 * asin(sqrt(sin((b.north - a.north) / 2) ^ 2
                 + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ^ 2)))::INTEGER AS distance_m
    FROM kept AS a JOIN kept AS b ON b.north BETWEEN a.north - 0.0002 AND a.north + 0.0002
    WHERE a.day - b.day BETWEEN 1 AND 180
)
SELECT row_id,
       (row_number() OVER (PARTITION BY row_id ORDER BY distance_m, comparable_row_id))::INTEGER AS comparable_rank,
       comparable_row_id, distance_m, comparable_ppsf
FROM pairs WHERE distance_m <= 1000 QUALIFY comparable_rank <= 5
