-- Trips joined to their pickup and drop-off features.
WITH t AS (SELECT DISTINCT * FROM trips),
pick AS (
    SELECT pickup_zip AS zip, fare_amount,
           to_timestamp((floor(epoch_us(tpep_pickup_datetime) / 900000000) - k) * 900 + 3600) AS w_end
    FROM t, range(0, 4) r(k)
    WHERE pickup_zip IS NOT NULL
),
pickup_f AS (
    SELECT CAST(zip AS INTEGER) AS zip, CAST(epoch(w_end) AS BIGINT) AS ts, avg(fare_amount) AS mean_fare_window_1h_pickup_zip,
           count(*) AS count_trips_window_1h_pickup_zip, strftime(w_end, '%Y-%m') AS yyyy_mm
    FROM pick GROUP BY zip, w_end
),
dropoff_f AS (
    SELECT CAST(dropoff_zip AS INTEGER) AS zip, CAST(epoch(w_end) AS BIGINT) AS ts, count(*) AS count_trips_window_30m_dropoff_zip,
           CASE WHEN dayofweek(timezone('America/New_York', w_end)) IN (0, 6) THEN 1 ELSE 0 END AS dropoff_is_weekend,
           strftime(w_end, '%Y-%m') AS yyyy_mm
    FROM (SELECT *, to_timestamp(floor(epoch_us(tpep_dropoff_datetime) / 1800000000) * 1800 + 1800) AS w_end
          FROM t WHERE dropoff_zip IS NOT NULL)
    GROUP BY dropoff_zip, w_end
),
lookup AS (
    SELECT trip_distance, fare_amount, pickup_zip, dropoff_zip,
           CAST(ceil(epoch_us(tpep_pickup_datetime) / 900000000) * 900 AS BIGINT) AS rounded_pickup_datetime,
           CAST(ceil(epoch_us(tpep_dropoff_datetime) / 1800000000) * 1800 AS BIGINT) AS rounded_dropoff_datetime
    FROM t
)
SELECT l.trip_distance, l.pickup_zip, l.dropoff_zip, l.fare_amount, p.mean_fare_window_1h_pickup_zip,
       p.count_trips_window_1h_pickup_zip, d.count_trips_window_30m_dropoff_zip, d.dropoff_is_weekend
FROM lookup l
LEFT JOIN pickup_f p ON l.pickup_zip = p.zip AND l.rounded_pickup_datetime = p.ts
LEFT JOIN dropoff_f d ON l.dropoff_zip = d.zip AND l.rounded_dropoff_datetime = d.ts
