-- User feature table: distinct counts, order medians and reorder shares.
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
)
SELECT * FROM user_f
