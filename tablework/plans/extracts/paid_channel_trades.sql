SELECT trade_id, channel, order_type, channel_status FROM trades
WHERE order_type IN (2, 3, 4, 5, 7)
  AND channel_status IN ('WAIT_SELLER_SEND_GOODS', 'WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED')
