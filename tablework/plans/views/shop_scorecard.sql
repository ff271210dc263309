WITH paid AS (
    SELECT merchant_id, channel, count(*) AS trade_count, sum(order_amount)::DECIMAL(28,2) AS fee
    FROM trades WHERE channel_status IN ('WAIT_SELLER_SEND_GOODS', 'WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED')
    GROUP BY 1, 2
)
SELECT m.merchant_id, m.merchant_name,
       (SELECT main_name || '--' || sub_name FROM lookups c
        WHERE c.kind = 'category' AND c.item_type = m.item_type AND c.sub_type = m.sub_type
        ORDER BY code LIMIT 1) AS category_label,
       (SELECT main_name FROM lookups WHERE kind = 'area' AND code = m.province_code) || '--'
           || (SELECT main_name FROM lookups WHERE kind = 'area' AND code = m.city_code) AS location_label,
       ifnull(mall.trade_count, 0) AS mall_orders, ifnull(mall.fee, 0) AS mall_fee,
       ifnull(agency.trade_count, 0) AS agency_orders, ifnull(agency.fee, 0) AS agency_fee,
       ifnull(store.trade_count, 0) AS store_orders, ifnull(store.fee, 0) AS store_fee,
       (SELECT count(*) FROM members x WHERE x.merchant_id = m.merchant_id) AS member_count,
       (SELECT count(*) FROM members x WHERE x.merchant_id = m.merchant_id AND group_code > 0) AS grouped_members,
       (SELECT count(*) FROM goods x WHERE supplier_id = m.merchant_id AND enabled = 1 AND x.delete_flag = 0) AS live_goods,
       (SELECT count(*) FROM guides x WHERE x.merchant_id = m.merchant_id AND x.delete_flag = 0) AS live_guides,
       strftime(m.expired_time, '%Y-%m-%d %H:%M:%S') AS expired_at
FROM merchants m
LEFT JOIN paid mall ON mall.merchant_id = m.merchant_id AND mall.channel = 'mall'
LEFT JOIN paid agency ON agency.merchant_id = m.merchant_id AND agency.channel = 'agency'
LEFT JOIN paid store ON store.merchant_id = m.merchant_id AND store.channel = 'store'
