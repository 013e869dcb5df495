-- Share of zero-sales days over each series' history.
WITH p AS (
    SELECT DISTINCT ON (store_id, sku, date) *, coalesce(total_sales_units, 0) AS sales FROM daily_stock
)
SELECT store_id, sku, count(*) AS days, CAST(count(*) FILTER (WHERE sales = 0) AS BIGINT) AS zero_days,
       count(*) FILTER (WHERE sales = 0) / count(*) AS zero_rate
FROM p GROUP BY store_id, sku
