-- Rides from the drop-off feature table by weekend flag.
WITH t AS (SELECT DISTINCT * FROM trips),
dropoff_f AS (
    SELECT CAST(dropoff_zip AS INTEGER) AS zip, CAST(epoch(w_end) AS BIGINT) AS ts, count(*) AS count_trips_window_30m_dropoff_zip,
           CASE WHEN dayofweek(timezone('America/New_York', w_end)) IN (0, 6) THEN 1 ELSE 0 END AS dropoff_is_weekend,
           strftime(w_end, '%Y-%m') AS yyyy_mm
    FROM (SELECT *, to_timestamp(floor(epoch_us(tpep_dropoff_datetime) / 1800000000) * 1800 + 1800) AS w_end
          FROM t WHERE dropoff_zip IS NOT NULL)
    GROUP BY dropoff_zip, w_end
)
SELECT dropoff_is_weekend, CAST(sum(count_trips_window_30m_dropoff_zip) AS BIGINT) AS num_rides
FROM dropoff_f WHERE dropoff_is_weekend IS NOT NULL GROUP BY dropoff_is_weekend
