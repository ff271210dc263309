WITH details AS (SELECT * FROM settlements WHERE kind = 'commission' AND entry_type <> 3),
items AS (
    SELECT t.guide_id, t.pay_time AS booked, round(sum(d.commission), 2) AS earned, 0 AS reversed, 0 AS direct
    FROM trades t JOIN details d ON d.trade_id = t.trade_id
    WHERE t.channel = 'store' AND t.channel_status IN
          ('WAIT_SELLER_SEND_GOODS', 'WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED', 'TRADE_CLOSED')
    GROUP BY t.trade_id, t.guide_id, t.pay_time
    UNION ALL
    SELECT t.guide_id, l.refund_time, 0, round(sum(d.commission), 2), 0
    FROM trade_lines l JOIN details d ON d.line_id = l.line_id JOIN trades t ON t.trade_id = l.trade_id
    WHERE l.refund_status = 'SUCCESS'
    GROUP BY l.line_id, t.guide_id, l.refund_time
    UNION ALL
    SELECT guide_id, pay_time, 0, 0, amount FROM settlements WHERE kind = 'income'
),
months AS (
    SELECT guide_id, date_trunc('month', booked)::DATE AS book_month,
           ifnull(sum(earned), 0)::DECIMAL(28,2) AS earned, ifnull(sum(reversed), 0)::DECIMAL(28,2) AS reversed,
           ifnull(sum(direct), 0)::DECIMAL(28,2) AS direct
    FROM items WHERE guide_id IS NOT NULL AND booked IS NOT NULL GROUP BY 1, 2
)
SELECT *, (earned - reversed + direct)::DECIMAL(28,2) AS net,
       (sum(earned - reversed + direct) OVER (PARTITION BY guide_id ORDER BY book_month))::DECIMAL(28,2) AS balance
FROM months
