WITH escaped AS (
    SELECT goods_id, supplier_price, new_time,
           '''' || COLUMNS('^(goods_name|article_no)$').replace('\', '\\').replace('''', '''''')
               .replace(chr(10), '\n').replace(chr(13), '\r').replace(chr(0), '\0') || '''' AS '\1'
    FROM goods
)
SELECT goods_id,
       '(' || concat_ws(', ', goods_id, ifnull(goods_name, 'NULL'), ifnull(article_no, 'NULL'),
                        ifnull(supplier_price::VARCHAR, 'NULL'),
                        ifnull(strftime(new_time, '''%Y-%m-%d %H:%M:%S'''), 'NULL')) || ')' AS value_text,
       (row_number() OVER (ORDER BY goods_id) - 1) // 10000 + 1 AS statement_no
FROM escaped
