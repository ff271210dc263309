SELECT goods_id, min(retail_price) AS lowest_price,
       'UPDATE goods SET supplier_price=' || min(retail_price) || ' WHERE goods_id="' || goods_id || '";' AS execute_sql
FROM goods_skus WHERE goods_id IS NOT NULL AND retail_price IS NOT NULL GROUP BY 1
