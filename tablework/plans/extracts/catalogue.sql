SELECT article_no, goods_id, goods_name, supplier_price FROM goods WHERE enabled = 1 AND delete_flag = 0
ORDER BY article_no NULLS FIRST, goods_id
