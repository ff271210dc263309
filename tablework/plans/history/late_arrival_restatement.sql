SELECT merchant_id, pay_time::DATE AS report_day,
       count(*) FILTER (NOT is_late) AS reported_num,
       ifnull(sum(order_amount) FILTER (NOT is_late), 0)::DECIMAL(28,2) AS reported_amount,
       count(*) AS restated_num, ifnull(sum(order_amount), 0)::DECIMAL(28,2) AS restated_amount,
       max(sync_time::DATE - pay_time::DATE)::INT AS max_delay_days
FROM (SELECT *, ifnull(sync_time::DATE > pay_time::DATE, false) AS is_late FROM trades)
WHERE delete_flag = 0 AND merchant_id IS NOT NULL AND pay_time IS NOT NULL
GROUP BY 1, 2
HAVING bool_or(is_late)
