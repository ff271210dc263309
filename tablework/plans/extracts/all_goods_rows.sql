SELECT 'goods' AS origin, goods_id, goods_name, article_no, supplier_price, new_time FROM goods
UNION ALL
SELECT 'goods_bak', goods_id, goods_name, article_no, supplier_price, new_time FROM goods_bak
