SELECT trade_id, t.trade_no, order_amount, count(refund_id) AS requests,
       ifnull(sum(back_money), 0)::DECIMAL(28,2) AS requested
FROM trades t LEFT JOIN refunds USING (trade_id) WHERE channel = 'direct' GROUP BY 1, 2, 3
