SELECT goods_id, article_no FROM goods WHERE article_no IS NOT NULL
UNION
SELECT goods_id, article_no FROM goods_bak WHERE article_no IS NOT NULL
