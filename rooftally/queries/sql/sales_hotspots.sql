WITH RECURSIVE dense AS (
    SELECT floor(16 * longitude)::INTEGER AS cell_x, floor(16 * latitude)::INTEGER AS cell_y, count(*) AS sale_count
    FROM sales WHERE in_region GROUP BY cell_x, cell_y
    QUALIFY sale_count * count(*) OVER () >= 2 * sum(sale_count) OVER ()
),
reachable AS (
    SELECT *, cell_x AS x, cell_y AS y, sale_count AS sales_there FROM dense
    UNION
    SELECT r.cell_x, r.cell_y, r.sale_count, d.cell_x, d.cell_y, d.sale_count
    FROM reachable AS r JOIN dense AS d ON abs(d.cell_x - r.x) <= 1 AND abs(d.cell_y - r.y) <= 1
)
SELECT cell_x, cell_y, sale_count, min([x, y])[1] AS hotspot_x, min([x, y])[2] AS hotspot_y,
       count(*) AS hotspot_cells, sum(sales_there)::BIGINT AS hotspot_sales
FROM reachable GROUP BY ALL
