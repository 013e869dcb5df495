-- Each count against the previous count plus the effective changes in between.
WITH line_rows AS (
    SELECT lower(regexp_replace(trim(trans_id), '^\{(.*)\}$', '\1', 's')) AS trans_id,
           item_id, store_id, date_time, change_type_id, quantity
    FROM change_lines
    WHERE item_id IS NOT NULL AND quantity IS NOT NULL
),
bodies AS (
    SELECT CAST(body AS JSON) AS j FROM change_messages WHERE json_valid(body)
),
fields AS (
    SELECT lower(regexp_replace(trim(j ->> 'trans_id'), '^\{(.*)\}$', '\1', 's')) AS trans_id,
           CASE WHEN json_type(j, '$.store_id') IN ('UBIGINT', 'BIGINT') THEN CAST(j ->> 'store_id' AS BIGINT) END AS store_id,
           CASE WHEN regexp_matches(j ->> 'date_time', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:\d\d)$')
                THEN TRY_CAST(j ->> 'date_time' AS TIMESTAMPTZ) END AS date_time,
           CASE WHEN json_type(j, '$.change_type_id') IN ('UBIGINT', 'BIGINT') THEN CAST(j ->> 'change_type_id' AS INTEGER) END AS change_type_id,
           CASE json_type(j, '$.items')
                WHEN 'ARRAY' THEN from_json(j -> 'items', '[{"item_id": "BIGINT", "quantity": "INTEGER"}]')
                WHEN 'OBJECT' THEN [from_json(j -> 'items', '{"item_id": "BIGINT", "quantity": "INTEGER"}')]
           END AS items
    FROM bodies
    WHERE json_type(j) = 'OBJECT'
),
message_rows AS (
    SELECT trans_id, it.item_id AS item_id, store_id, date_time, change_type_id, it.quantity AS quantity
    FROM (SELECT *, unnest(items) AS it FROM fields
          WHERE trans_id IS NOT NULL AND store_id IS NOT NULL AND date_time IS NOT NULL
            AND change_type_id IS NOT NULL AND items IS NOT NULL)
    WHERE it.item_id IS NOT NULL AND it.quantity IS NOT NULL
),
both_feeds AS (
    SELECT * FROM line_rows UNION ALL SELECT * FROM message_rows
),
change_log AS (
    SELECT trans_id, item_id, store_id, date_time, change_type_id, quantity
    FROM (SELECT *, row_number() OVER (PARTITION BY trans_id, item_id
                                       ORDER BY date_time, store_id, change_type_id NULLS FIRST, quantity) AS rn
          FROM both_feeds)
    WHERE rn = 1
),
effective AS (
    SELECT c.trans_id, c.item_id, c.store_id, c.date_time,
           CASE c.change_type_id WHEN 1 THEN 'sale' WHEN 2 THEN 'restock' WHEN 3 THEN 'shrinkage' WHEN 4 THEN 'bopis' END AS change_type,
           c.quantity
    FROM change_log c JOIN stores s ON c.store_id = s.store_id
    WHERE c.change_type_id IN (1, 2, 3, 4)
      AND NOT (lower(trim(s.name)) = 'online' AND c.change_type_id = 4)
),
per_time AS (
    SELECT store_id, item_id, date_time, quantity
    FROM (SELECT *, row_number() OVER (PARTITION BY store_id, item_id, date_time ORDER BY id DESC) AS rn
          FROM stock_counts WHERE quantity IS NOT NULL)
    WHERE rn = 1
),
pairs AS (
    SELECT * FROM (
        SELECT store_id, item_id, date_time, quantity,
               lag(date_time) OVER (PARTITION BY store_id, item_id ORDER BY date_time) AS previous_date_time,
               lag(quantity) OVER (PARTITION BY store_id, item_id ORDER BY date_time) AS previous_quantity
        FROM per_time)
    WHERE previous_date_time IS NOT NULL
)
SELECT p.store_id, p.item_id, p.date_time, p.quantity, p.previous_date_time, p.previous_quantity,
       CAST(coalesce(sum(e.quantity), 0) AS BIGINT) AS change_quantity,
       CAST(p.previous_quantity + coalesce(sum(e.quantity), 0) AS BIGINT) AS expected,
       CAST(p.quantity - p.previous_quantity - coalesce(sum(e.quantity), 0) AS BIGINT) AS variance
FROM pairs p
LEFT JOIN effective e ON e.store_id = p.store_id AND e.item_id = p.item_id
     AND e.date_time >= p.previous_date_time AND e.date_time < p.date_time
GROUP BY p.store_id, p.item_id, p.date_time, p.quantity, p.previous_date_time, p.previous_quantity
