SELECT member_id, trade_id, trade_no, merchant_id, guide_id, order_amount, creation_time
FROM trades
WHERE member_id IS NOT NULL AND channel = 'store'
  AND channel_status IN ('WAIT_SELLER_SEND_GOODS', 'WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED')
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY creation_time DESC NULLS LAST, trade_id DESC) = 1
