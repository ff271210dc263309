SELECT goods_id, sharding_key, sum(ifnull(num, 0))::BIGINT AS sold_units,
       sum(ifnull(units, 0))::BIGINT AS returned_units, sold_units - returned_units AS net_units
FROM trade_lines JOIN trades USING (trade_id) JOIN goods USING (goods_id)
LEFT JOIN (SELECT line_id, sum(back_num) AS units FROM refunds GROUP BY 1) USING (line_id)
WHERE order_type IN (2, 3, 4, 5, 7)
GROUP BY 1, 2
