SELECT g.* REPLACE (ifnull(lowest, supplier_price) AS supplier_price), lowest IS NOT NULL AS matched
FROM goods g LEFT JOIN (SELECT goods_id, min(retail_price) AS lowest FROM goods_skus GROUP BY 1) USING (goods_id)
