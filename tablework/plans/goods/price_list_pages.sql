SELECT *, row_number() OVER (ORDER BY lowest_price NULLS FIRST, goods_id) - 1 AS row_offset,
       row_offset // 1000 + 1 AS page_no
FROM (SELECT goods_id, min(retail_price) AS lowest_price FROM goods_skus WHERE goods_id IS NOT NULL GROUP BY 1)
