-- Newest usable count per store and item; ties go to the larger file row id.
SELECT store_id, item_id, id, employee_id, date_time, quantity
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, item_id ORDER BY date_time DESC, id DESC) AS rn
      FROM stock_counts WHERE quantity IS NOT NULL)
WHERE rn = 1
