-- Distinct keys, largest key, buckets and embedding width per categorical column.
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
global_m AS (
    SELECT count(DISTINCT CASE WHEN days_prior_to_last_order <= 30 THEN order_id END) AS global_cnt_distinct_order_id_last_30_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 180 THEN order_id END) AS global_cnt_distinct_order_id_last_180_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 360 THEN order_id END) AS global_cnt_distinct_order_id_last_360_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 30 THEN user_id END) AS global_cnt_distinct_user_id_last_30_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 180 THEN user_id END) AS global_cnt_distinct_user_id_last_180_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 360 THEN user_id END) AS global_cnt_distinct_user_id_last_360_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 30 THEN product_id END) AS global_cnt_distinct_product_id_last_30_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 180 THEN product_id END) AS global_cnt_distinct_product_id_last_180_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 360 THEN product_id END) AS global_cnt_distinct_product_id_last_360_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 30 THEN department_id END) AS global_cnt_distinct_department_id_last_30_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 180 THEN department_id END) AS global_cnt_distinct_department_id_last_180_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 360 THEN department_id END) AS global_cnt_distinct_department_id_last_360_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 30 THEN aisle_id END) AS global_cnt_distinct_aisle_id_last_30_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 180 THEN aisle_id END) AS global_cnt_distinct_aisle_id_last_180_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 360 THEN aisle_id END) AS global_cnt_distinct_aisle_id_last_360_days
    FROM pr
),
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
),
product_cat AS (
    SELECT product_id, aisle_id, department_id FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_id DESC, add_to_cart_order DESC) AS rn FROM pr)
    WHERE rn = 1
),
user_m AS (
    SELECT user_id,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 30 THEN order_id END) AS user_cnt_distinct_order_id_last_30_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 180 THEN order_id END) AS user_cnt_distinct_order_id_last_180_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 360 THEN order_id END) AS user_cnt_distinct_order_id_last_360_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 30 THEN product_id END) AS user_cnt_distinct_product_id_last_30_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 180 THEN product_id END) AS user_cnt_distinct_product_id_last_180_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 360 THEN product_id END) AS user_cnt_distinct_product_id_last_360_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 30 THEN department_id END) AS user_cnt_distinct_department_id_last_30_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 180 THEN department_id END) AS user_cnt_distinct_department_id_last_180_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 360 THEN department_id END) AS user_cnt_distinct_department_id_last_360_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 30 THEN aisle_id END) AS user_cnt_distinct_aisle_id_last_30_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 180 THEN aisle_id END) AS user_cnt_distinct_aisle_id_last_180_days,
           count(DISTINCT CASE WHEN days_prior_to_last_order <= 360 THEN aisle_id END) AS user_cnt_distinct_aisle_id_last_360_days,
           CAST(sum(CASE WHEN days_prior_to_last_order <= 30 THEN reordered END) AS BIGINT) AS user_sum_reordered_last_30_days,
           CAST(sum(CASE WHEN days_prior_to_last_order <= 180 THEN reordered END) AS BIGINT) AS user_sum_reordered_last_180_days,
           CAST(sum(CASE WHEN days_prior_to_last_order <= 360 THEN reordered END) AS BIGINT) AS user_sum_reordered_last_360_days,
           CAST(sum(CASE WHEN days_prior_to_last_order <= 30 THEN 1 END) AS BIGINT) AS user_sum_1_last_30_days,
           CAST(sum(CASE WHEN days_prior_to_last_order <= 180 THEN 1 END) AS BIGINT) AS user_sum_1_last_180_days,
           CAST(sum(CASE WHEN days_prior_to_last_order <= 360 THEN 1 END) AS BIGINT) AS user_sum_1_last_360_days
    FROM pr GROUP BY user_id
),
per_order AS (
    SELECT user_id, order_id, count(*) AS lines, any_value(days_since_prior_order) AS gap FROM pr GROUP BY user_id, order_id
),
user_med AS (
    SELECT user_id, CAST(coalesce(quantile_disc(lines, 0.5), 0) AS BIGINT) AS user_med_lines_per_order,
           CAST(coalesce(quantile_disc(gap, 0.5), 0) AS DOUBLE) AS user_med_days_since_prior_order
    FROM per_order GROUP BY user_id
),
product_f AS (
    SELECT m.product_id,
           CAST(coalesce(c.aisle_id, 0) AS INTEGER) AS aisle_id,
           CAST(coalesce(c.department_id, 0) AS INTEGER) AS department_id,
           coalesce(m.product_cnt_distinct_user_id_last_30_days / nullif(g.global_cnt_distinct_user_id_last_30_days, 0), 0) AS product_shr_distinct_users_last_30_days,
           coalesce(m.product_cnt_distinct_user_id_last_180_days / nullif(g.global_cnt_distinct_user_id_last_180_days, 0), 0) AS product_shr_distinct_users_last_180_days,
           coalesce(m.product_cnt_distinct_user_id_last_360_days / nullif(g.global_cnt_distinct_user_id_last_360_days, 0), 0) AS product_shr_distinct_users_last_360_days,
           coalesce(m.product_cnt_distinct_order_id_last_30_days / nullif(g.global_cnt_distinct_order_id_last_30_days, 0), 0) AS product_shr_distinct_orders_last_30_days,
           coalesce(m.product_cnt_distinct_order_id_last_180_days / nullif(g.global_cnt_distinct_order_id_last_180_days, 0), 0) AS product_shr_distinct_orders_last_180_days,
           coalesce(m.product_cnt_distinct_order_id_last_360_days / nullif(g.global_cnt_distinct_order_id_last_360_days, 0), 0) AS product_shr_distinct_orders_last_360_days,
           coalesce(m.product_sum_reordered_last_30_days / nullif(m.product_sum_1_last_30_days, 0), 0) AS product_shr_reordered_last_30_days,
           coalesce(m.product_sum_reordered_last_180_days / nullif(m.product_sum_1_last_180_days, 0), 0) AS product_shr_reordered_last_180_days,
           coalesce(m.product_sum_reordered_last_360_days / nullif(m.product_sum_1_last_360_days, 0), 0) AS product_shr_reordered_last_360_days
    FROM product_m m LEFT JOIN product_cat c ON m.product_id = c.product_id CROSS JOIN global_m g
),
user_f AS (
    SELECT u.user_id,
           u.user_cnt_distinct_order_id_last_30_days,
           u.user_cnt_distinct_order_id_last_180_days,
           u.user_cnt_distinct_order_id_last_360_days,
           u.user_cnt_distinct_product_id_last_30_days,
           u.user_cnt_distinct_product_id_last_180_days,
           u.user_cnt_distinct_product_id_last_360_days,
           u.user_cnt_distinct_department_id_last_30_days,
           u.user_cnt_distinct_department_id_last_180_days,
           u.user_cnt_distinct_department_id_last_360_days,
           u.user_cnt_distinct_aisle_id_last_30_days,
           u.user_cnt_distinct_aisle_id_last_180_days,
           u.user_cnt_distinct_aisle_id_last_360_days,
           d.user_med_lines_per_order,
           d.user_med_days_since_prior_order,
           coalesce(u.user_sum_reordered_last_30_days / nullif(u.user_sum_1_last_30_days, 0), 0) AS user_shr_reordered_last_30_days,
           coalesce(u.user_sum_reordered_last_180_days / nullif(u.user_sum_1_last_180_days, 0), 0) AS user_shr_reordered_last_180_days,
           coalesce(u.user_sum_reordered_last_360_days / nullif(u.user_sum_1_last_360_days, 0), 0) AS user_shr_reordered_last_360_days
    FROM user_m u JOIN user_med d ON u.user_id = d.user_id
),
labels AS (
    SELECT user_id, product_id, CAST(max(CASE WHEN eval_set = 'train' THEN 1 ELSE 0 END) AS INTEGER) AS label
    FROM details WHERE eval_set IN ('prior', 'train') GROUP BY user_id, product_id
),
examples AS (
    SELECT l.user_id, l.product_id, l.label,
           u.user_cnt_distinct_order_id_last_30_days,
           u.user_cnt_distinct_order_id_last_180_days,
           u.user_cnt_distinct_order_id_last_360_days,
           u.user_cnt_distinct_product_id_last_30_days,
           u.user_cnt_distinct_product_id_last_180_days,
           u.user_cnt_distinct_product_id_last_360_days,
           u.user_cnt_distinct_department_id_last_30_days,
           u.user_cnt_distinct_department_id_last_180_days,
           u.user_cnt_distinct_department_id_last_360_days,
           u.user_cnt_distinct_aisle_id_last_30_days,
           u.user_cnt_distinct_aisle_id_last_180_days,
           u.user_cnt_distinct_aisle_id_last_360_days,
           u.user_med_lines_per_order,
           u.user_med_days_since_prior_order,
           u.user_shr_reordered_last_30_days,
           u.user_shr_reordered_last_180_days,
           u.user_shr_reordered_last_360_days,
           p.aisle_id,
           p.department_id,
           p.product_shr_distinct_users_last_30_days,
           p.product_shr_distinct_users_last_180_days,
           p.product_shr_distinct_users_last_360_days,
           p.product_shr_distinct_orders_last_30_days,
           p.product_shr_distinct_orders_last_180_days,
           p.product_shr_distinct_orders_last_360_days,
           p.product_shr_reordered_last_30_days,
           p.product_shr_reordered_last_180_days,
           p.product_shr_reordered_last_360_days
    FROM labels l JOIN user_f u ON l.user_id = u.user_id JOIN product_f p ON l.product_id = p.product_id
),
long AS (
    SELECT DISTINCT 'user_id' AS column_name, CAST(user_id AS BIGINT) AS value FROM examples
    UNION SELECT DISTINCT 'product_id', CAST(product_id AS BIGINT) FROM examples
    UNION SELECT DISTINCT 'aisle_id', CAST(aisle_id AS BIGINT) FROM examples
    UNION SELECT DISTINCT 'department_id', CAST(department_id AS BIGINT) FROM examples
)
SELECT column_name, count(value) AS distinct_values, max(value) AS max_value, max(value) + 1 AS buckets,
       CAST(greatest(floor(pow(max(value), 0.25)), 1) AS INTEGER) AS embedding_width
FROM long GROUP BY column_name
