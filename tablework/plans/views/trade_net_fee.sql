WITH fees AS (
    SELECT *, order_amount + ifnull(post_fee, 0) - ifnull((
        SELECT sum(back_money + ifnull(back_post_fee, 0))
        FROM refunds r WHERE r.trade_id = t.trade_id AND r.status = 1), 0) AS fee
    FROM trades t
    WHERE channel = 'direct' AND direct_status = 6 AND online_type = '0'
)
SELECT trade_id, merchant_id, member_id, trade_no,
       (CASE WHEN abs(fee) > 99999999.99 THEN sign(fee) * 99999999.99 ELSE fee END)::DECIMAL(10,2) AS total_fee,
       pay_time, end_time, '1' AS trade_type
FROM fees
