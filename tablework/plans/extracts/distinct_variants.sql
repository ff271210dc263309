SELECT DISTINCT * FROM goods_skus
