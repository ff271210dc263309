SELECT goods_id, min(retail_price) AS lowest_price, max(retail_price) AS highest_price FROM goods_skus GROUP BY 1
