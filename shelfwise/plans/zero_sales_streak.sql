-- Consecutive zero-sales rows up to each day.
WITH p AS (
    SELECT DISTINCT ON (store_id, sku, date) *, coalesce(total_sales_units, 0) AS sales FROM daily_stock
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, sku ORDER BY date) AS rn FROM p
),
b AS (
    SELECT *, max(CASE WHEN sales <> 0 THEN rn END)
                  OVER (PARTITION BY store_id, sku ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_sale
    FROM r
)
SELECT store_id, sku, date, CAST(rn - coalesce(last_sale, 0) AS INTEGER) AS streak FROM b
