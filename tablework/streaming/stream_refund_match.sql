SELECT refund_id, r.trade_id, back_money, confirm_time, t.trade_id IS NOT NULL AS matched, merchant_id, pay_time,
       (epoch_us(confirm_time) - epoch_us(pay_time)) // 1000000 AS wait_seconds
FROM refunds r
LEFT JOIN trades t ON t.trade_id = r.trade_id AND confirm_time BETWEEN pay_time AND pay_time + INTERVAL 168 HOUR
WHERE status = 1 AND confirm_time IS NOT NULL
