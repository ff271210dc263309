SELECT merchant_id, pay_time::DATE AS report_day, kind, count(*) AS entry_count,
       ifnull(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
       ifnull(sum(amount) FILTER (if(kind = 'cost', state IN (1, 3, 4), state IN (2, 4, 6, 7))), 0)::DECIMAL(28,2)
           AS open_amount,
       ifnull(sum(amount) FILTER (state = 5), 0)::DECIMAL(28,2) AS settled_amount
FROM (SELECT DISTINCT * FROM settlements)
WHERE delete_flag = 0 AND is_show = 1 AND merchant_id IS NOT NULL AND pay_time IS NOT NULL
  AND (kind IN ('cost', 'subsidy') OR (kind = 'profit' AND is_self = 0))
GROUP BY 1, 2, 3
