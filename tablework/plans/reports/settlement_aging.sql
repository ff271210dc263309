WITH entries AS (
    SELECT DISTINCT *, DATE '2018-07-01' - pay_time::DATE AS age FROM settlements
    WHERE delete_flag = 0 AND is_show = 1 AND merchant_id IS NOT NULL AND pay_time < DATE '2018-07-01'
      AND ((kind = 'cost' AND state IN (1, 3, 4)) OR (kind = 'subsidy' AND state IN (2, 4, 6, 7))
           OR (kind = 'profit' AND is_self = 0 AND state IN (2, 4, 6, 7)))
)
SELECT merchant_id, kind, count(*) AS open_count, ifnull(sum(amount), 0)::DECIMAL(28,2) AS open_amount,
       ifnull(sum(amount) FILTER (age BETWEEN 1 AND 7), 0)::DECIMAL(28,2) AS up_to_7,
       ifnull(sum(amount) FILTER (age BETWEEN 8 AND 30), 0)::DECIMAL(28,2) AS up_to_30,
       ifnull(sum(amount) FILTER (age BETWEEN 31 AND 90), 0)::DECIMAL(28,2) AS up_to_90,
       ifnull(sum(amount) FILTER (age > 90), 0)::DECIMAL(28,2) AS over_90, max(age)::INT AS oldest_days
FROM entries GROUP BY 1, 2
