SELECT merchant_id, (DATE '2018-06-18' - (
           SELECT max(pay_time)::DATE FROM trades t
           WHERE t.merchant_id = m.merchant_id AND t.delete_flag = 0 AND t.creation_time < DATE '2018-06-19'
       ))::INT AS idle_days
FROM merchants m WHERE creation_time < DATE '2018-06-19'
