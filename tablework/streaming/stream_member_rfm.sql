SELECT member_id, count(*) AS order_num, ifnull(sum(order_amount), 0)::DECIMAL(28,2) AS spend,
       last(trade_id ORDER BY creation_time NULLS FIRST, trade_id) AS last_trade_id, max(creation_time) AS last_order_time,
       ifnull(DATE '2018-07-01' - max(creation_time)::DATE, 9999)::INT AS no_order_days
FROM trades
WHERE member_id IS NOT NULL AND channel = 'store'
  AND channel_status IN ('WAIT_SELLER_SEND_GOODS', 'WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED')
GROUP BY 1
