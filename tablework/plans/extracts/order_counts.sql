SELECT merchant_id, count(*) AS order_num, count(*) FILTER (order_status IN (1, 3, 4)) AS valid_order_num
FROM trades WHERE delete_flag = 0 GROUP BY 1
