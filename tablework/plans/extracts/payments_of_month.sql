SELECT trade_id, merchant_id, pay_time, order_amount FROM trades WHERE strftime(pay_time, '%Y-%m') = '2018-06'
