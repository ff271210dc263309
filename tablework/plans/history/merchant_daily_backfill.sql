WITH dated AS (SELECT *, DATE '2018-06-01' AS first_day, DATE '2018-07-01' AS end_day FROM merchants),
spine AS (
    SELECT merchant_id, unnest(range(greatest(creation_time::DATE, first_day), end_day, INTERVAL 1 DAY))::DATE AS report_day,
           delete_flag, subsidy_rate
    FROM dated WHERE creation_time < end_day
),
paid AS (
    SELECT merchant_id, pay_time::DATE AS report_day, count(*) AS order_num,
           count(*) FILTER (is_valid) AS valid_order_num, sum(order_amount) AS order_total_amount,
           sum(order_amount) FILTER (is_valid) AS order_amount, sum(pay_money) FILTER (is_valid) AS pay_money,
           sum(silver_credit) FILTER (is_valid) AS silver_credit, sum(red_credit) FILTER (is_valid) AS red_credit,
           sum(discount) FILTER (is_valid) AS discount
    FROM (SELECT *, order_status IN (1, 3, 4) AS is_valid FROM trades WHERE delete_flag = 0) GROUP BY 1, 2
),
owed AS (
    SELECT merchant_id, pay_time::DATE AS report_day,
           sum(amount) FILTER (kind = 'cost') AS cost_total,
           sum(amount) FILTER (kind = 'cost' AND state IN (1, 3, 4)) AS cost_open,
           sum(amount) FILTER (kind = 'cost' AND state = 5) AS cost_settled,
           sum(amount) FILTER (kind = 'subsidy') AS subsidy_total,
           sum(amount) FILTER (kind = 'subsidy' AND state IN (2, 4, 6, 7)) AS subsidy_open,
           sum(amount) FILTER (is_profit) AS profit_total,
           sum(amount) FILTER (is_profit AND state IN (2, 4, 6, 7)) AS profit_open,
           sum(amount) FILTER (is_profit AND state = 1) AS profit_unconfirmed,
           sum(amount) FILTER (is_profit AND state IN (2, 6)) AS profit_confirmed,
           sum(amount) FILTER (is_profit AND state IN (4, 7)) AS profit_applying,
           sum(amount) FILTER (is_profit AND state = 5) AS profit_settled
    FROM (SELECT *, kind = 'profit' AND is_self = 0 AS is_profit FROM settlements WHERE delete_flag = 0 AND is_show = 1)
    GROUP BY 1, 2
),
recruited_merchants AS (
    SELECT referrer_id AS merchant_id, creation_time::DATE AS report_day, count(*) AS new_merchants
    FROM merchants WHERE delete_flag = 0 GROUP BY 1, 2
),
recruited_members AS (
    SELECT merchant_id, creation_time::DATE AS report_day, count(*) AS new_members
    FROM members WHERE delete_flag = 0 GROUP BY 1, 2
)
SELECT s.merchant_id, s.report_day, s.delete_flag, s.subsidy_rate,
       ifnull(order_num, 0) AS order_num, ifnull(valid_order_num, 0) AS valid_order_num,
       coalesce(COLUMNS('^(order_total_amount|order_amount|pay_money|.*_credit|discount)$'), 0)::DECIMAL(28,2) AS '\1',
       (s.report_day - (SELECT max(t.pay_time)::DATE FROM trades t
                        WHERE t.merchant_id = s.merchant_id AND t.delete_flag = 0
                          AND t.creation_time < s.report_day + 1))::INT AS idle_days,
       coalesce(COLUMNS('^(cost_.*|subsidy_total|subsidy_open|profit_.*)$'), 0)::DECIMAL(28,2) AS '\1',
       ifnull(new_merchants, 0) AS new_merchants, ifnull(new_members, 0) AS new_members
FROM spine s
LEFT JOIN paid USING (merchant_id, report_day)
LEFT JOIN owed USING (merchant_id, report_day)
LEFT JOIN recruited_merchants USING (merchant_id, report_day)
LEFT JOIN recruited_members USING (merchant_id, report_day)
