-- The labels the basket feature job stores beside its feature tables.
WITH orders_r AS (
    SELECT *, CAST(coalesce(sum(days_since_prior_order) OVER (
               PARTITION BY user_id ORDER BY order_number ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS DOUBLE)
               AS days_prior_to_last_order
    FROM baskets
),
lines AS (
    SELECT order_id, product_id, add_to_cart_order, max(reordered) AS reordered
    FROM basket_lines GROUP BY order_id, product_id, add_to_cart_order
),
details AS (
    SELECT o.eval_set, o.user_id, o.order_number, o.order_id, o.order_dow, o.order_hour_of_day,
           o.days_since_prior_order, o.days_prior_to_last_order, l.product_id, l.add_to_cart_order,
           p.aisle_id, p.department_id, l.reordered
    FROM lines l JOIN orders_r o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id
),
pr AS (SELECT * FROM details WHERE eval_set = 'prior'),
labels AS (
    SELECT user_id, product_id, CAST(max(CASE WHEN eval_set = 'train' THEN 1 ELSE 0 END) AS INTEGER) AS label
    FROM details WHERE eval_set IN ('prior', 'train') GROUP BY user_id, product_id
)
SELECT * FROM labels
