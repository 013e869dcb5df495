-- Accuracy, macro precision, recall, F1 and AUC per model.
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
),
votes AS (
    SELECT user_id, churn, p1, p2, p3, p4, p5, p1 + p2 + p3 + p4 + p5 AS votes,
           CASE WHEN p1 + p2 + p3 + p4 + p5 >= 4 THEN 1 ELSE 0 END AS all_4_of_5,
           CASE WHEN p1 + p2 + p3 + p4 >= 3 THEN 1 ELSE 0 END AS top4_3_of_4,
           CASE WHEN p1 + p2 + p3 >= 2 THEN 1 ELSE 0 END AS top3_2_of_3,
           CASE WHEN p1 + p2 >= 1 THEN 1 ELSE 0 END AS top2_1_of_2,
           CASE WHEN p1 + p2 + p3 + p4 + p5 >= 3 THEN 1 ELSE 0 END AS majority
    FROM (SELECT user_id, churn,
                 CASE WHEN orders < 6 THEN 1 ELSE 0 END AS p1, CASE WHEN mean_gap > 14 THEN 1 ELSE 0 END AS p2,
                 CASE WHEN reorder_share < 0.4 THEN 1 ELSE 0 END AS p3, CASE WHEN mean_lines < 8 THEN 1 ELSE 0 END AS p4,
                 CASE WHEN last_gap >= 20 THEN 1 ELSE 0 END AS p5
          FROM examples)
),
long AS (
    SELECT 'p1' AS model, churn AS actual, p1 AS predicted, CAST(p1 AS DOUBLE) AS score FROM votes
    UNION ALL SELECT 'p2', churn, p2, p2 FROM votes
    UNION ALL SELECT 'p3', churn, p3, p3 FROM votes
    UNION ALL SELECT 'p4', churn, p4, p4 FROM votes
    UNION ALL SELECT 'p5', churn, p5, p5 FROM votes
    UNION ALL SELECT 'majority', churn, majority, votes / 5 FROM votes
),
c AS (
    SELECT model, count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS correct,
           count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tp0, count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp1,
           count(*) FILTER (WHERE predicted = 0) AS pred0, count(*) FILTER (WHERE predicted = 1) AS pred1,
           count(*) FILTER (WHERE actual = 0) AS act0, count(*) FILTER (WHERE actual = 1) AS act1
    FROM long GROUP BY model
),
pr AS (
    SELECT model, correct / n AS accuracy,
           coalesce(tp0 / nullif(pred0, 0), 0) AS p0, coalesce(tp1 / nullif(pred1, 0), 0) AS p1,
           coalesce(tp0 / nullif(act0, 0), 0) AS r0, coalesce(tp1 / nullif(act1, 0), 0) AS r1
    FROM c
),
pairs AS (
    SELECT a.model, avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS auc
    FROM long a JOIN long b ON a.model = b.model AND a.actual = 1 AND b.actual = 0
    GROUP BY a.model
)
SELECT pr.model, accuracy, (p0 + p1) / 2 AS precision, (r0 + r1) / 2 AS recall,
       (coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) + coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0)) / 2 AS f1,
       pairs.auc
FROM pr LEFT JOIN pairs ON pr.model = pairs.model
