WITH cohorts AS (
    SELECT member_id, date_trunc('month', creation_time)::DATE AS signup_month,
           count(*) OVER (PARTITION BY date_trunc('month', creation_time)) AS cohort_size
    FROM members WHERE delete_flag = 0 AND creation_time IS NOT NULL
)
SELECT signup_month, date_diff('month', signup_month, pay_time)::INT AS month_offset, cohort_size,
       count(DISTINCT member_id) AS buyers, ifnull(sum(order_amount), 0)::DECIMAL(28,2) AS amount,
       count(DISTINCT member_id) / cohort_size AS retention
FROM cohorts JOIN trades USING (member_id)
WHERE delete_flag = 0 AND order_status IN (1, 3, 4) AND pay_time >= signup_month
GROUP BY 1, 2, 3
