SELECT goods_id, ifnull(sum(num), 0)::BIGINT AS units, ifnull(sum(line_fee), 0)::DECIMAL(28,2) AS fees
FROM trade_lines GROUP BY 1
