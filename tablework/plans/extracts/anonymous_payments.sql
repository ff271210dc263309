SELECT trade_id, merchant_id, pay_time, order_amount FROM trades WHERE pay_time IS NOT NULL AND member_id IS NULL
