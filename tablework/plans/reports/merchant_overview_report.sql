SELECT m.merchant_id, account_no, promo_code, merchant_name,
       (SELECT main_name FROM lookups WHERE kind = 'area' AND code = province_code) AS province_name,
       (SELECT main_name FROM lookups WHERE kind = 'area' AND code = city_code) AS city_name,
       (SELECT main_name FROM lookups WHERE kind = 'area' AND code = district_code) AS district_name,
       first_order_time, total_member_count, today_member_count, referred_count,
       yesterday_amount, today_amount, today_order_count, order_amount, order_count
FROM merchants m
LEFT JOIN (
    SELECT merchant_id, count(*) AS total_member_count,
           count(*) FILTER (creation_time >= DATE '2018-06-19') AS today_member_count
    FROM members WHERE delete_flag = 0 AND creation_time < DATE '2018-06-20' GROUP BY 1
) USING (merchant_id)
LEFT JOIN (
    SELECT referrer_id AS merchant_id, count(*) AS referred_count
    FROM merchants WHERE delete_flag = 0 AND creation_time < DATE '2018-06-20' GROUP BY 1
) USING (merchant_id)
LEFT JOIN (
    SELECT merchant_id, min(pay_time) AS first_order_time,
           sum(if(pay_time::DATE = DATE '2018-06-18', ifnull(order_amount, 0), 0))::DECIMAL(28,2) AS yesterday_amount,
           sum(if(pay_time::DATE = DATE '2018-06-19', ifnull(order_amount, 0), 0))::DECIMAL(28,2) AS today_amount,
           count(*) FILTER (pay_time::DATE = DATE '2018-06-19') AS today_order_count,
           sum(ifnull(order_amount, 0))::DECIMAL(28,2) AS order_amount, count(*) AS order_count
    FROM trades WHERE delete_flag = 0 AND pay_time < DATE '2018-06-20' GROUP BY 1
) USING (merchant_id)
