SELECT child_column, count(*) AS child_rows, count(*) - count(id) AS null_rows,
       count(id) FILTER (NOT resolves) AS orphan_rows, count(DISTINCT id) FILTER (NOT resolves) AS orphan_keys
FROM (
    SELECT 'trades.merchant_id' AS child_column, merchant_id AS id,
           merchant_id IN (SELECT merchant_id FROM merchants) AS resolves FROM trades
    UNION ALL SELECT 'trades.member_id', member_id, member_id IN (SELECT member_id FROM members) FROM trades
    UNION ALL SELECT 'trades.guide_id', guide_id, guide_id IN (SELECT guide_id FROM guides) FROM trades
    UNION ALL SELECT 'trade_lines.trade_id', trade_id, trade_id IN (SELECT trade_id FROM trades) FROM trade_lines
    UNION ALL SELECT 'trade_lines.goods_id', goods_id, goods_id IN (SELECT goods_id FROM goods) FROM trade_lines
    UNION ALL SELECT 'refunds.trade_id', trade_id, trade_id IN (SELECT trade_id FROM trades) FROM refunds
    UNION ALL SELECT 'refunds.line_id', line_id, line_id IN (SELECT line_id FROM trade_lines) FROM refunds
    UNION ALL SELECT 'settlements.trade_id', trade_id, trade_id IN (SELECT trade_id FROM trades) FROM settlements
    UNION ALL SELECT 'goods_skus.goods_id', goods_id, goods_id IN (SELECT goods_id FROM goods) FROM goods_skus
)
GROUP BY 1
