SELECT line_id, trade_id, l.goods_id, num, line_fee, sharding_key, sharding_key IS NOT NULL AS routed
FROM trade_lines l LEFT JOIN goods g ON g.goods_id = l.goods_id AND enabled = 1 AND delete_flag = 0
