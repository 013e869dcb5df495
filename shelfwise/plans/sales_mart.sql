-- Till lines with category, weekend flag and month key.
WITH mart AS (
    SELECT t.ticket_number, t.sold_date, t.store_id, t.customer_id, t.item_id, t.quantity, t.sales_price, t.net_paid,
           p.department AS category,
           CASE WHEN dayofweek(t.sold_date) IN (0, 6) THEN 'Y' ELSE 'N' END AS weekend,
           CAST(year(t.sold_date) * 100 + month(t.sold_date) AS INTEGER) AS month_id
    FROM ticket_lines t LEFT JOIN products p ON t.item_id = p.product_id
)
SELECT * FROM mart
