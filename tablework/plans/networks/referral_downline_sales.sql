WITH RECURSIVE ancestors AS (
    SELECT merchant_id, merchant_id AS ancestor, referrer_id AS onward, [merchant_id] AS visited FROM merchants
    UNION ALL
    SELECT a.merchant_id, m.merchant_id, m.referrer_id, list_append(visited, m.merchant_id)
    FROM ancestors a JOIN merchants m ON m.merchant_id = a.onward
    WHERE NOT list_contains(visited, m.merchant_id)
),
sales AS (
    SELECT merchant_id, sum(order_amount) AS amount FROM trades
    WHERE delete_flag = 0 AND order_status IN (1, 3, 4) AND pay_time IS NOT NULL GROUP BY 1
)
SELECT ancestor AS merchant_id, count(*) FILTER (len(visited) = 2) AS direct_count, count(*) - 1 AS downline_count,
       (max(len(visited)) - 1)::INT AS downline_depth,
       ifnull(sum(amount) FILTER (len(visited) = 1), 0)::DECIMAL(28,2) AS own_amount,
       ifnull(sum(amount) FILTER (len(visited) > 1), 0)::DECIMAL(28,2) AS downline_amount
FROM ancestors LEFT JOIN sales USING (merchant_id) GROUP BY ancestor
