WITH versions AS (
    SELECT NULL AS seq_no, goods_id, goods_name, article_no, supplier_price, new_time FROM goods
    UNION ALL BY NAME
    SELECT * FROM goods_bak
)
SELECT goods_id, first(goods_name ORDER BY seq_no NULLS FIRST) AS goods_name,
       first(article_no ORDER BY seq_no NULLS FIRST) AS article_no,
       last(supplier_price ORDER BY seq_no NULLS FIRST) AS supplier_price,
       last(new_time ORDER BY seq_no NULLS FIRST) AS new_time, max(seq_no) AS last_seq
FROM versions GROUP BY 1
