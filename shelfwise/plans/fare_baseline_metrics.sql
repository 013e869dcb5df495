-- Error of the per-zone mean fare as a predictor.
WITH t AS (SELECT DISTINCT * FROM trips),
z AS (
    SELECT fare_amount, avg(fare_amount) OVER (PARTITION BY pickup_zip) AS prediction
    FROM t WHERE pickup_zip IS NOT NULL
)
SELECT count(*) AS rows, avg((fare_amount - prediction) ^ 2) AS mse, sqrt(avg((fare_amount - prediction) ^ 2)) AS rmse FROM z
