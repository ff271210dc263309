WITH items AS (
    SELECT merchant_id, pay_time AS booked, order_amount AS paid, 0 AS refunded
    FROM trades
    WHERE (channel = 'direct' AND direct_status BETWEEN 2 AND 9) OR (channel = 'store' AND channel_status IN
          ('WAIT_SELLER_SEND_GOODS', 'WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED', 'TRADE_CLOSED'))
    UNION ALL
    SELECT merchant_id, confirm_time, 0, back_money
    FROM refunds JOIN trades USING (trade_id) WHERE status = 1 AND channel IN ('direct', 'store')
    UNION ALL
    SELECT merchant_id, refund_time, 0, line_fee
    FROM trade_lines JOIN trades USING (trade_id) WHERE refund_status = 'SUCCESS' AND channel IN ('direct', 'store')
),
daily AS (
    SELECT merchant_id, booked::DATE AS book_day, ifnull(sum(paid), 0)::DECIMAL(28,2) AS paid,
           ifnull(sum(refunded), 0)::DECIMAL(28,2) AS refunded
    FROM items WHERE merchant_id IS NOT NULL AND booked IS NOT NULL GROUP BY 1, 2
)
SELECT *, (sum(paid - refunded) OVER (PARTITION BY merchant_id ORDER BY book_day))::DECIMAL(28,2) AS balance
FROM daily
