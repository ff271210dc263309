SELECT 'merchants' AS table_name, NULL::BIGINT AS row_id, 1::BIGINT AS shop_id, merchant_name AS row_name,
       delete_flag, 0 AS online_pay, NULL::VARCHAR AS msg_app_key
FROM merchants
UNION ALL SELECT 'guides', guide_id, 1, guide_name, delete_flag, NULL, NULL FROM guides
UNION ALL SELECT 'members', member_id, 1, nick, delete_flag, NULL, NULL FROM members
UNION ALL SELECT 'goods', goods_id, 1, goods_name, delete_flag, NULL, NULL FROM goods
