WITH store_orders AS (
    SELECT * FROM trades
    WHERE channel = 'store' AND channel_status IN ('WAIT_SELLER_SEND_GOODS', 'WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED')
)
SELECT *, no_order_days AS has_order_days
FROM (
    SELECT m.member_id, g.guide_id, m.vip_status,
           (SELECT count(*) FROM store_orders o WHERE o.member_id = m.member_id) AS order_num,
           ifnull((SELECT sum(order_amount) FROM store_orders o WHERE o.member_id = m.member_id), 0)::DECIMAL(28,2) AS spend,
           ifnull(DATE '2018-07-01' - (SELECT max(o.creation_time)::DATE FROM store_orders o WHERE o.member_id = m.member_id),
                  9999)::INT AS no_order_days
    FROM members m LEFT JOIN guides g ON g.guide_no = m.guide_no
)
