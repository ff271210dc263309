SELECT * FROM members WHERE app_shop_no > 0
UNION
SELECT * FROM members WHERE app_shop_no = 0 AND phone NOT IN (SELECT phone FROM members WHERE app_shop_no > 0)
