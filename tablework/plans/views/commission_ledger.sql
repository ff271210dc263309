WITH details AS (SELECT * FROM settlements WHERE kind = 'commission' AND entry_type <> 3)
SELECT '1' AS order_type, 0 AS entry_type, t.trade_id, NULL::BIGINT AS line_id, t.guide_id,
       0::BIGINT AS refund_id, t.pay_time AS created,
       (t.channel_status = 'TRADE_FINISHED')::INT AS commission_status,
       round(ifnull(sum(d.commission), 0), 2)::DECIMAL(28,2) AS amount
FROM trades t JOIN details d ON d.trade_id = t.trade_id
WHERE t.channel = 'store' AND t.channel_status IN
      ('WAIT_SELLER_SEND_GOODS', 'WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED', 'TRADE_CLOSED')
GROUP BY t.trade_id, t.guide_id, t.pay_time, t.channel_status
UNION ALL
SELECT '1', 1, l.trade_id, l.line_id, t.guide_id, 0, l.refund_time, 0,
       (-round(ifnull(sum(d.commission), 0), 2))::DECIMAL(28,2)
FROM trade_lines l JOIN details d ON d.line_id = l.line_id LEFT JOIN trades t ON t.trade_id = l.trade_id
WHERE l.refund_status = 'SUCCESS'
GROUP BY l.trade_id, l.line_id, t.guide_id, l.refund_time
UNION ALL
SELECT '2', entry_type, trade_id, line_id, guide_id, refund_id, pay_time, state, amount
FROM settlements WHERE kind = 'income'
