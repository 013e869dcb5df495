-- One zero-quantity marker change per distinct usable count.
SELECT DISTINCT store_id, item_id, date_time, CAST(NULL AS VARCHAR) AS trans_id,
       CAST(-1 AS INTEGER) AS change_type_id, CAST(0 AS INTEGER) AS quantity
FROM stock_counts WHERE quantity IS NOT NULL
