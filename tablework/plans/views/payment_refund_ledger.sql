SELECT * REPLACE (strftime(booked_at, '%Y-%m-%d %H:%M:%S') AS booked_at)
FROM (
    SELECT '1' AS order_type, '1' AS trade_type, '订单成交' AS reason, trade_id, trade_no, merchant_id,
           guide_id, order_amount AS trade_fee, post_fee, pay_time AS booked_at
    FROM trades WHERE channel = 'direct' AND direct_status BETWEEN 2 AND 9 AND pay_time IS NOT NULL
    UNION ALL
    SELECT '1', '2', '订单退款', t.trade_id, r.trade_no, t.merchant_id, t.guide_id, r.back_money,
           r.back_post_fee, r.confirm_time
    FROM refunds r LEFT JOIN trades t ON t.trade_id = r.trade_id WHERE r.status = 1
    UNION ALL
    SELECT '2', '1', '订单成交', trade_id, trade_no, merchant_id, guide_id, order_amount, post_fee, pay_time
    FROM trades WHERE channel = 'store' AND channel_status IN
         ('WAIT_SELLER_SEND_GOODS', 'WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED', 'TRADE_CLOSED')
    UNION ALL
    SELECT '2', '2', '订单退款', t.trade_id, t.trade_no, t.merchant_id, t.guide_id, l.line_fee,
           CASE WHEN l.line_status IN ('WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED') THEN 0 ELSE t.post_fee END,
           l.refund_time
    FROM trade_lines l LEFT JOIN trades t ON t.trade_id = l.trade_id WHERE l.refund_status = 'SUCCESS'
)
