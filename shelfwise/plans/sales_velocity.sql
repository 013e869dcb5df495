-- Mean daily sales over the current row and up to 90 rows before it.
WITH p AS (
    SELECT DISTINCT ON (store_id, sku, date) *, coalesce(total_sales_units, 0) AS sales FROM daily_stock
)
SELECT store_id, sku, date,
       avg(sales) OVER (PARTITION BY store_id, sku ORDER BY date ROWS BETWEEN 90 PRECEDING AND CURRENT ROW) AS daily_sales_units
FROM p
