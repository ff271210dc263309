SELECT merchant_id, count(*) AS members FROM members WHERE delete_flag = 0 GROUP BY 1
