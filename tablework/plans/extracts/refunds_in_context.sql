SELECT refund_id, back_num, t.merchant_id, l.goods_id, goods_name
FROM refunds r JOIN trade_lines l ON l.line_id = r.line_id
LEFT JOIN trades t ON t.trade_id = r.trade_id LEFT JOIN goods g ON g.goods_id = l.goods_id
