SELECT goods_id, goods_name, article_no, supplier_price, new_time FROM goods
UNION ALL BY NAME
SELECT new_time, supplier_price, goods_id FROM goods_bak
