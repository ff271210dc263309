SELECT merchant_id, pay_time::DATE AS report_day, count(*) AS order_num, count(*) FILTER (is_valid) AS valid_order_num,
       ifnull(sum(t.order_amount), 0)::DECIMAL(28,2) AS order_total_amount,
       ifnull(sum(t.order_amount) FILTER (is_valid), 0)::DECIMAL(28,2) AS order_amount,
       ifnull(sum(t.pay_money) FILTER (is_valid), 0)::DECIMAL(28,2) AS pay_money,
       ifnull(sum(t.discount) FILTER (is_valid), 0)::DECIMAL(28,2) AS discount
FROM (SELECT *, order_status IN (1, 3, 4) AS is_valid FROM trades) t
WHERE delete_flag = 0 AND merchant_id IS NOT NULL AND pay_time IS NOT NULL
GROUP BY 1, 2
