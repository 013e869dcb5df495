WITH bought AS (
    SELECT DISTINCT CAST(o.user_id AS BIGINT) AS user_id, CAST(l.product_id AS BIGINT) AS product_id
    FROM baskets o
    JOIN basket_lines l ON l.order_id = o.order_id
    JOIN products p ON p.product_id = l.product_id
    WHERE o.eval_set = 'prior' AND o.user_id IS NOT NULL
),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
together AS (
    SELECT a.product_id AS p, b.product_id AS q, count(*) AS both_n
    FROM bought a
    JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY ALL
),
scores AS (
    SELECT u.user_id, s.p AS product_id, round(sum(s.both_n / sqrt(CAST(np.n AS DOUBLE) * nq.n)), 6) AS score
    FROM bought u
    JOIN together s ON s.q = u.product_id
    JOIN buyers np ON np.product_id = s.p
    JOIN buyers nq ON nq.product_id = s.q
    WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.user_id = u.user_id AND x.product_id = s.p)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS place
    FROM scores
    WHERE score > 0
)
SELECT user_id, CAST(place AS INTEGER) AS rank, product_id, score FROM ranked WHERE place <= 10
