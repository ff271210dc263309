WITH direct AS (
    SELECT merchant_id, direct_status = 6 AND online_type = '0' AS is_finished,
           ifnull(is_points_trade, 0) = 0 OR (is_points_trade > 0 AND direct_status <> 1) AS is_listed,
           order_amount + ifnull(post_fee, 0) - ifnull((
               SELECT sum(back_money + ifnull(back_post_fee, 0))
               FROM refunds r WHERE r.trade_id = t.trade_id AND r.status = 1), 0) AS fee
    FROM trades t WHERE channel = 'direct' AND merchant_id IS NOT NULL
)
SELECT merchant_id, count(*) FILTER (is_listed) AS listed_trades, count(*) FILTER (is_finished) AS finished_trades,
       (sum(if(abs(fee) > 99999999.99, sign(fee) * 99999999.99, fee)) FILTER (is_finished))::DECIMAL(20,2) AS earned
FROM direct GROUP BY 1 HAVING listed_trades > 0 AND finished_trades > 0
