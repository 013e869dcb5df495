-- One row per (trans_id, item_id) from exported till lines and valid change messages.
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
)
SELECT trans_id, item_id, store_id, date_time, change_type_id, quantity
FROM (SELECT *, row_number() OVER (PARTITION BY trans_id, item_id
                                   ORDER BY date_time, store_id, change_type_id NULLS FIRST, quantity) AS rn
      FROM both_feeds)
WHERE rn = 1
