-- Distribution of distinct tickets per customer.
WITH per AS (
    SELECT customer_id, count(DISTINCT ticket_number) AS n FROM ticket_lines
    WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT count(*) AS customers, avg(n) AS mean, stddev_samp(n) AS stddev, min(n) AS min_tickets,
       quantile_disc(n, 0.25) AS q25, quantile_disc(n, 0.5) AS q50, quantile_disc(n, 0.75) AS q75,
       max(n) AS max_tickets
FROM per
