SELECT trade_id,
       if(abs(order_amount) > 99999999.99, sign(order_amount) * 99999999.99, order_amount)::DECIMAL(10,2) AS narrow_amount,
       abs(order_amount) > 99999999.99 AS is_capped
FROM trades
