-- Panel corrected for the stock calculations.
WITH p AS (
    SELECT DISTINCT ON (store_id, sku, date) *, coalesce(total_sales_units, 0) AS sales FROM daily_stock
),
x AS (
    SELECT *,
           coalesce(lag(on_hand_inventory_units) OVER w,
                    on_hand_inventory_units + sales - replenishment_units)
             + replenishment_units - sales - coalesce(on_hand_inventory_units, 0) AS phantom
    FROM p
    WINDOW w AS (PARTITION BY store_id, sku ORDER BY date)
)
SELECT store_id, sku, date, product_category, sales AS total_sales_units,
       CASE WHEN on_hand_inventory_units < 0 THEN 0 ELSE on_hand_inventory_units END AS on_hand,
       CASE WHEN replenishment_flag = 1 THEN replenishment_units ELSE 0 END AS replenishment_units,
       replenishment_flag, units_on_order, units_in_transit, units_in_dc,
       CAST(coalesce(phantom, 0) AS BIGINT) AS phantom_units
FROM x
