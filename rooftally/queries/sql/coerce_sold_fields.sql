WITH fields AS (
    SELECT row_id, close_date, purchase_contract_date, listing_contract_date, contract_status_change_date,
           close_price, list_price, original_list_price, living_area, lot_size_acres, bedrooms_total,
           bathrooms_total_integer, days_on_market, year_built, latitude, longitude
    FROM typed WHERE table_name = 'sold_extracts'
),
filled_before AS (
    SELECT row_id, count(cell) AS cells FROM sold_cells
    WHERE regexp_matches(column_name, '(_date|_price|_area|_acres|_total|_integer|_market|_built|itude)$')
    GROUP BY row_id
),
filled_after AS (
    SELECT row_id, list_count([UNPACK(COLUMNS(* EXCLUDE (row_id))::VARCHAR)]) AS cells FROM fields
)
SELECT fields.*, (filled_before.cells - filled_after.cells)::INTEGER AS values_lost
FROM fields JOIN filled_before USING (row_id) JOIN filled_after USING (row_id)
