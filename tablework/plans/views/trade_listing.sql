SELECT trade_id, '1' AS trade_type, trade_no, merchant_id, member_id, guide_id, direct_status,
       creation_time, pay_time, end_time, order_amount, ifnull(total_back_money, 0) AS refund_fee,
       post_fee, ifnull(list_fee, order_amount) AS list_fee, discount, buyer_memo, online_type,
       0 AS commission_freeze_day, ifnull(is_points_trade, 0) AS is_points_trade
FROM trades t
WHERE channel = 'direct'
  AND (t.is_points_trade IS NULL OR t.is_points_trade = 0 OR (t.is_points_trade > 0 AND direct_status <> 1))
