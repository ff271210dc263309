WITH sales AS (
    SELECT date_trunc('month', t.pay_time)::DATE AS sale_month, m.province_code, m.city_code,
           t.merchant_id, t.member_id, t.order_amount
    FROM trades t LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
    WHERE t.delete_flag = 0 AND t.order_status IN (1, 3, 4) AND t.pay_time IS NOT NULL
),
grains AS (
    SELECT 'city' AS grain, city_code AS area_code, * FROM sales
    UNION ALL SELECT 'province', province_code, * REPLACE (NULL AS city_code) FROM sales
    UNION ALL SELECT 'all', NULL, * REPLACE (NULL AS province_code, NULL AS city_code) FROM sales
)
SELECT sale_month, grain, province_code, city_code, a.main_name AS area_name, count(*) AS order_count,
       ifnull(sum(order_amount), 0)::DECIMAL(28,2) AS amount,
       count(DISTINCT merchant_id) AS sellers, count(DISTINCT member_id) AS buyers
FROM grains LEFT JOIN lookups a ON a.kind = 'area' AND a.code = area_code
GROUP BY 1, 2, 3, 4, 5
