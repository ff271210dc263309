SELECT trade_id, (order_amount + ifnull(post_fee, 0) - ifnull(total_back_money, 0))::DECIMAL(20,2) AS takings,
       (0 - ifnull(silver_credit, 0) - ifnull(red_credit, 0))::DECIMAL(19,2) AS vouchers
FROM trades WHERE order_status IN (1, 3, 4)
