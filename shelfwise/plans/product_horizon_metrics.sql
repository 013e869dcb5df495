-- Per product: distinct orders and users, reorders and lines per horizon.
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
product_m AS (
    SELECT product_id,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 30 THEN order_id END) AS product_cnt_distinct_order_id_last_30_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 180 THEN order_id END) AS product_cnt_distinct_order_id_last_180_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 360 THEN order_id END) AS product_cnt_distinct_order_id_last_360_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 30 THEN user_id END) AS product_cnt_distinct_user_id_last_30_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 180 THEN user_id END) AS product_cnt_distinct_user_id_last_180_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 360 THEN user_id END) AS product_cnt_distinct_user_id_last_360_days,
           CAST(sum(CASE WHEN days_prior_to_last_order <= 30 THEN reordered END) AS BIGINT) AS product_sum_reordered_last_30_days,
           CAST(sum(CASE WHEN days_prior_to_last_order <= 180 THEN reordered END) AS BIGINT) AS product_sum_reordered_last_180_days,
           CAST(sum(CASE WHEN days_prior_to_last_order <= 360 THEN reordered END) AS BIGINT) AS product_sum_reordered_last_360_days,
           CAST(sum(CASE WHEN days_prior_to_last_order <= 30 THEN 1 END) AS BIGINT) AS product_sum_1_last_30_days,
           CAST(sum(CASE WHEN days_prior_to_last_order <= 180 THEN 1 END) AS BIGINT) AS product_sum_1_last_180_days,
           CAST(sum(CASE WHEN days_prior_to_last_order <= 360 THEN 1 END) AS BIGINT) AS product_sum_1_last_360_days
    FROM pr GROUP BY product_id
)
SELECT * FROM product_m
