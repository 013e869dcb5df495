-- One row per exported count batch: distinct file rows and those without a quantity.
WITH once AS (SELECT DISTINCT ON (id) * FROM stock_counts)
SELECT store_id, date_time, count(*) AS rows, count(*) FILTER (WHERE quantity IS NULL) AS null_quantities
FROM once GROUP BY store_id, date_time
