-- The merged feature table equals the features over all lines.
WITH mart AS (
    SELECT t.ticket_number, t.sold_date, t.store_id, t.customer_id, t.item_id, t.quantity, t.sales_price, t.net_paid,
           p.department AS category,
           CASE WHEN dayofweek(t.sold_date) IN (0, 6) THEN 'Y' ELSE 'N' END AS weekend,
           CAST(year(t.sold_date) * 100 + month(t.sold_date) AS INTEGER) AS month_id
    FROM ticket_lines t LEFT JOIN products p ON t.item_id = p.product_id
),
features AS (
    SELECT customer_id, count(DISTINCT (ticket_number, sold_date)) AS total_trans,
           sum(CASE WHEN category = 'snacks' AND month_id = 202512 THEN CASE WHEN net_paid > 0 THEN net_paid ELSE 0 END ELSE 0 END) AS total_sales_snacks_202512,
           sum(CASE WHEN category = 'snacks' AND month_id = 202511 THEN CASE WHEN net_paid > 0 THEN net_paid ELSE 0 END ELSE 0 END) AS total_sales_snacks_202511,
           sum(CASE WHEN category = 'snacks' AND month_id = 202510 THEN CASE WHEN net_paid > 0 THEN net_paid ELSE 0 END ELSE 0 END) AS total_sales_snacks_202510,
           sum(CASE WHEN category = 'beverages' AND month_id = 202512 THEN CASE WHEN net_paid > 0 THEN net_paid ELSE 0 END ELSE 0 END) AS total_sales_beverages_202512,
           sum(CASE WHEN category = 'beverages' AND month_id = 202511 THEN CASE WHEN net_paid > 0 THEN net_paid ELSE 0 END ELSE 0 END) AS total_sales_beverages_202511,
           sum(CASE WHEN category = 'beverages' AND month_id = 202510 THEN CASE WHEN net_paid > 0 THEN net_paid ELSE 0 END ELSE 0 END) AS total_sales_beverages_202510,
           sum(CASE WHEN category = 'frozen' AND month_id = 202512 THEN CASE WHEN net_paid > 0 THEN net_paid ELSE 0 END ELSE 0 END) AS total_sales_frozen_202512,
           sum(CASE WHEN category = 'frozen' AND month_id = 202511 THEN CASE WHEN net_paid > 0 THEN net_paid ELSE 0 END ELSE 0 END) AS total_sales_frozen_202511,
           sum(CASE WHEN category = 'frozen' AND month_id = 202510 THEN CASE WHEN net_paid > 0 THEN net_paid ELSE 0 END ELSE 0 END) AS total_sales_frozen_202510
    FROM mart WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT * FROM features
