SELECT trade_id, trade_no, merchant_name, order_amount, pay_time, buyer_memo
FROM trades LEFT JOIN merchants USING (merchant_id)
