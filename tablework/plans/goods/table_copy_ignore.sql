SELECT goods_id, goods_name, article_no, supplier_price, new_time, real_sales_num, 'kept' AS outcome FROM goods
UNION ALL
SELECT goods_id, goods_name, article_no, supplier_price, new_time, NULL, 'inserted'
FROM goods_bak WHERE goods_id NOT IN (SELECT goods_id FROM goods)
QUALIFY row_number() OVER (PARTITION BY goods_id ORDER BY seq_no) = 1
