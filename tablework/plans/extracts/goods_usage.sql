SELECT goods_id,
       nullif((SELECT count(*) FROM goods_skus x WHERE x.goods_id = g.goods_id), 0) AS variants,
       nullif((SELECT count(*) FROM goods_bak x WHERE x.goods_id = g.goods_id), 0) AS versions,
       nullif((SELECT count(*) FROM trade_lines x WHERE x.goods_id = g.goods_id), 0) AS order_lines
FROM goods g
