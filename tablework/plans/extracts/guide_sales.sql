WITH store_orders AS (
    SELECT * FROM trades
    WHERE channel = 'store' AND channel_status IN ('WAIT_SELLER_SEND_GOODS', 'WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED')
)
SELECT guide_id, guide_name, (SELECT count(*) FROM store_orders o WHERE o.guide_id = g.guide_id) AS order_num,
       ifnull((SELECT sum(order_amount) FROM store_orders o WHERE o.guide_id = g.guide_id), 0)::DECIMAL(28,2) AS amount
FROM guides g
