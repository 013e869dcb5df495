-- One 0/1 column per listed department.
SELECT product_id,
       CASE WHEN department = 'produce' THEN 1 ELSE 0 END AS is_produce,
       CASE WHEN department = 'snacks' THEN 1 ELSE 0 END AS is_snacks,
       CASE WHEN department = 'beverages' THEN 1 ELSE 0 END AS is_beverages,
       CASE WHEN department = 'frozen' THEN 1 ELSE 0 END AS is_frozen
FROM products
