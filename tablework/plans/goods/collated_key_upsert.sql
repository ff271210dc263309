WITH offered AS (
    SELECT *, row_number() OVER (ORDER BY part, place) AS turn,
           translate(regexp_replace(article_no, ' +$', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT 0 AS part, goods_id AS place, goods_id, goods_name, article_no, supplier_price, new_time FROM goods
          UNION ALL
          SELECT 1, seq_no, goods_id, goods_name, article_no, supplier_price, new_time FROM goods_bak)
)
SELECT first(article_no ORDER BY turn) AS article_no, first(goods_id ORDER BY turn) AS goods_id,
       first(goods_name ORDER BY turn) AS goods_name, last(supplier_price ORDER BY turn) AS supplier_price,
       last(new_time ORDER BY turn) AS new_time, count(*) AS source_rows
FROM offered GROUP BY folded, CASE WHEN folded IS NULL THEN turn END
