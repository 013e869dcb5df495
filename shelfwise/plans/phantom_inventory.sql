-- Unexplained book movement per series and day, flagged against running average sales.
WITH p AS (
    SELECT DISTINCT ON (store_id, sku, date) *, coalesce(total_sales_units, 0) AS sales FROM daily_stock
),
x AS (
    SELECT store_id, sku, date,
           coalesce(lag(on_hand_inventory_units) OVER w,
                    on_hand_inventory_units + sales - replenishment_units)
             + replenishment_units - sales - coalesce(on_hand_inventory_units, 0) AS phantom_units,
           avg(sales) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg_sales
    FROM p
    WINDOW w AS (PARTITION BY store_id, sku ORDER BY date)
)
SELECT store_id, sku, date, CAST(phantom_units AS BIGINT) AS phantom_units, running_avg_sales,
       CASE WHEN phantom_units <> 0 AND abs(phantom_units) > 5 * running_avg_sales THEN 1 ELSE 0 END AS phantom_flag
FROM x
