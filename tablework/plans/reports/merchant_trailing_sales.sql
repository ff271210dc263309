WITH spread AS (
    SELECT merchant_id, member_id, order_amount, pay_time::DATE AS sale_day, unnest(range(30))::INT AS age
    FROM trades
    WHERE delete_flag = 0 AND order_status IN (1, 3, 4) AND pay_time IS NOT NULL AND merchant_id IS NOT NULL
)
SELECT merchant_id, sale_day + age AS report_day,
       ifnull(sum(order_amount) FILTER (age < 1), 0)::DECIMAL(28,2) AS amount_1d,
       ifnull(sum(order_amount) FILTER (age < 7), 0)::DECIMAL(28,2) AS amount_7d,
       ifnull(sum(order_amount), 0)::DECIMAL(28,2) AS amount_30d,
       count(*) AS orders_30d, count(DISTINCT member_id) AS buyers_30d
FROM spread GROUP BY 1, 2
