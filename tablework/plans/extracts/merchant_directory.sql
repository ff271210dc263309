SELECT merchant_id AS "商家编号", account_no AS "商家账号", promo_code AS "推广号", merchant_name AS "商家名称" FROM merchants
