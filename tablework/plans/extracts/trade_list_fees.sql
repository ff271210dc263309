SELECT trade_id, coalesce(list_fee, order_amount) AS list_fee, coalesce(total_back_money, 0) AS refunded FROM trades
