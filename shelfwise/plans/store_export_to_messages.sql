-- One compact JSON message per transaction; oversized ones become one-item messages.
WITH lines AS (
    SELECT DISTINCT lower(regexp_replace(trim(trans_id), '^\{(.*)\}$', '\1', 's')) AS trans_id,
           item_id, store_id, date_time, quantity, change_type_id
    FROM change_lines WHERE item_id IS NOT NULL AND quantity IS NOT NULL
),
items AS (
    SELECT trans_id, item_id, min(quantity) AS quantity FROM lines GROUP BY trans_id, item_id
),
tx AS (
    SELECT trans_id, min(store_id) AS store_id, min(date_time) AS date_time, min(change_type_id) AS change_type_id
    FROM lines GROUP BY trans_id
),
packed AS (
    SELECT t.trans_id, t.store_id, t.date_time, t.change_type_id,
           list({'item_id': i.item_id, 'quantity': i.quantity} ORDER BY i.item_id) AS items
    FROM tx t JOIN items i ON t.trans_id = i.trans_id
    GROUP BY t.trans_id, t.store_id, t.date_time, t.change_type_id
),
bodies AS (
    SELECT *, CAST(to_json({'trans_id': trans_id, 'store_id': store_id,
                            'date_time': strftime(date_time, '%Y-%m-%dT%H:%M:%S.%gZ'),
                            'change_type_id': change_type_id, 'items': items}) AS VARCHAR) AS body
    FROM packed
),
whole AS (
    SELECT trans_id, 0 AS part, store_id, date_time, change_type_id, CAST(len(items) AS INTEGER) AS n_items, body
    FROM bodies WHERE octet_length(encode(body)) <= 262144
),
split AS (
    SELECT trans_id, CAST(u.pos - 1 AS INTEGER) AS part, store_id, date_time, change_type_id, 1 AS n_items,
           CAST(to_json({'trans_id': trans_id, 'store_id': store_id,
                         'date_time': strftime(date_time, '%Y-%m-%dT%H:%M:%S.%gZ'),
                         'change_type_id': change_type_id, 'items': [u.item]}) AS VARCHAR) AS body
    FROM (SELECT b.*, unnest(items) AS item, generate_subscripts(items, 1) AS pos
          FROM bodies b WHERE octet_length(encode(body)) > 262144) u
)
SELECT * FROM whole UNION ALL SELECT * FROM split
