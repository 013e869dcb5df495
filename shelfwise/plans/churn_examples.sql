-- Per shopper: prior-order behaviour and whether the last order followed a lapse.
WITH lines AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM basket_lines),
per_order AS (SELECT order_id, count(*) AS lines, sum(reordered) AS reordered_lines FROM lines GROUP BY order_id),
prior AS (
    SELECT o.*, p.lines, p.reordered_lines FROM baskets o LEFT JOIN per_order p ON o.order_id = p.order_id
    WHERE o.eval_set = 'prior'
),
stats AS (
    SELECT user_id, count(*) AS orders, coalesce(avg(days_since_prior_order), 0) AS mean_gap,
           coalesce(arg_max_null(days_since_prior_order, order_number), 0) AS last_gap,
           avg(coalesce(lines, 0)) AS mean_lines,
           coalesce(sum(reordered_lines) / nullif(sum(lines), 0), 0) AS reorder_share
    FROM prior GROUP BY user_id
),
last AS (
    SELECT user_id, arg_max_null(days_since_prior_order, order_number) AS gap
    FROM baskets WHERE eval_set IN ('train', 'test') GROUP BY user_id
),
examples AS (
    SELECT s.user_id, s.orders, CAST(s.mean_gap AS DOUBLE) AS mean_gap, CAST(s.last_gap AS DOUBLE) AS last_gap,
           CAST(s.mean_lines AS DOUBLE) AS mean_lines, CAST(s.reorder_share AS DOUBLE) AS reorder_share,
           CASE WHEN l.gap >= 30 THEN 'Yes' ELSE 'No' END AS churn_string,
           CASE WHEN l.gap >= 30 THEN 1 ELSE 0 END AS churn
    FROM stats s JOIN last l ON s.user_id = l.user_id
)
SELECT * FROM examples
