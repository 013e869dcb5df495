-- Trips with pickup and drop-off rounded up to the feature windows.
WITH t AS (SELECT DISTINCT * FROM trips),
lookup AS (
    SELECT trip_distance, fare_amount, pickup_zip, dropoff_zip,
           CAST(ceil(epoch_us(tpep_pickup_datetime) / 900000000) * 900 AS BIGINT) AS rounded_pickup_datetime,
           CAST(ceil(epoch_us(tpep_dropoff_datetime) / 1800000000) * 1800 AS BIGINT) AS rounded_dropoff_datetime
    FROM t
)
SELECT * FROM lookup
