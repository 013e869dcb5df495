-- Improbably long zero-sales runs given the series' zero-sales rate.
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
, z AS (
    SELECT *, CAST(rn - coalesce(last_sale, 0) AS INTEGER) AS streak,
           count(*) FILTER (WHERE sales = 0) OVER (PARTITION BY store_id, sku) / count(*) OVER (PARTITION BY store_id, sku) AS zero_rate
    FROM b
)
SELECT store_id, sku, date, zero_rate, streak, pow(zero_rate, streak) AS probability,
       CASE WHEN pow(zero_rate, streak) < 0.05 THEN 1 ELSE 0 END AS zero_sales_flag
FROM z
