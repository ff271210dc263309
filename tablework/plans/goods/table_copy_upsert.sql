WITH earliest AS (SELECT * FROM goods_bak QUALIFY row_number() OVER (PARTITION BY goods_id ORDER BY seq_no) = 1),
latest AS (SELECT * FROM goods_bak QUALIFY row_number() OVER (PARTITION BY goods_id ORDER BY seq_no DESC) = 1)
SELECT goods_id, g.goods_name, g.article_no, g.supplier_price, if(seq_no IS NULL, g.new_time, l.new_time) AS new_time,
       real_sales_num, if(seq_no IS NULL, 'kept', 'updated') AS outcome
FROM goods g LEFT JOIN latest l USING (goods_id)
UNION ALL
SELECT goods_id, e.goods_name, e.article_no, e.supplier_price, l.new_time, NULL, 'inserted'
FROM earliest e JOIN latest l USING (goods_id) WHERE goods_id NOT IN (SELECT goods_id FROM goods)
