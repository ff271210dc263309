SELECT goods_id, min(retail_price) AS lowest_price FROM goods_skus WHERE goods_id IS NOT NULL GROUP BY 1
ORDER BY lowest_price NULLS FIRST, goods_id LIMIT 1000 OFFSET 50
