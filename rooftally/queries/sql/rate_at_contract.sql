WITH observations AS (
    SELECT observed, avg(rate) AS rate FROM weekly_rates
    WHERE observed IS NOT NULL AND rate IS NOT NULL GROUP BY observed
)
SELECT row_id, max(observed) AS rate_date, arg_max(rate, observed) AS contract_rate,
       CASE WHEN close_price > 0 AND contract_rate > 0
            THEN close_price * (contract_rate / 1200) / (1 - pow(1 + contract_rate / 1200, -360)) END
           AS monthly_payment
FROM sales LEFT JOIN observations ON observed <= purchase_contract_date GROUP BY row_id, close_price
