WITH active AS (
    SELECT DISTINCT merchant_id, pay_time::DATE AS pay_day FROM trades
    WHERE delete_flag = 0 AND merchant_id IS NOT NULL AND pay_time::DATE <= DATE '2018-06-30'
),
spells AS (
    SELECT merchant_id, pay_day + 1 AS idle_from,
           ifnull((SELECT min(b.pay_day) - 1 FROM active b WHERE b.merchant_id = a.merchant_id AND b.pay_day > a.pay_day),
                  DATE '2018-06-30') AS idle_to
    FROM active a
)
SELECT *, (idle_to - idle_from + 1)::INT AS idle_days, idle_to = DATE '2018-06-30' AS still_idle
FROM spells WHERE idle_to - idle_from + 1 >= 14
