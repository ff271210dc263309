WITH totals AS (
    SELECT trade_id, order_amount, total_back_money,
           (SELECT count(*) FROM trade_lines l WHERE l.trade_id = t.trade_id) AS line_count,
           ifnull((SELECT sum(line_fee) FROM trade_lines l WHERE l.trade_id = t.trade_id), 0)::DECIMAL(28,2) AS line_total,
           ifnull((SELECT sum(back_money) FROM refunds r WHERE r.trade_id = t.trade_id AND status = 1), 0)::DECIMAL(28,2)
               AS refund_total
    FROM trades t WHERE delete_flag = 0
)
SELECT * EXCLUDE (total_back_money), line_count = 0 AS no_lines,
       line_count > 0 AND line_total <> ifnull(order_amount, 0) AS lines_differ,
       refund_total <> ifnull(total_back_money, 0) AS refunds_differ,
       refund_total > 0 AND refund_total > ifnull(order_amount, 0) AS over_refunded
FROM totals WHERE no_lines OR lines_differ OR refunds_differ OR over_refunded
