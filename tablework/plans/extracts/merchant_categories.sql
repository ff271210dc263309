WITH categories AS (SELECT * FROM lookups WHERE kind = 'category')
SELECT merchant_id, item_type, sub_type,
       (SELECT main_name || '--' || sub_name FROM categories c
        WHERE c.item_type = m.item_type AND c.sub_type = m.sub_type ORDER BY code LIMIT 1) AS category_label,
       nullif((SELECT count(*) FROM categories c WHERE c.item_type = m.item_type AND c.sub_type = m.sub_type), 0)
           AS definitions
FROM merchants m
