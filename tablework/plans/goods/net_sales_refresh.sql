WITH nets AS (
    SELECT l.goods_id,
           sum(ifnull(num, 0) - ifnull((SELECT sum(back_num) FROM refunds r WHERE r.line_id = l.line_id), 0))::BIGINT AS net
    FROM trade_lines l JOIN trades t USING (trade_id)
    WHERE t.order_type IN (2, 3, 4, 5, 7) AND l.goods_id IS NOT NULL
    GROUP BY 1
)
SELECT g.* REPLACE (ifnull(net, real_sales_num) AS real_sales_num), net IS NOT NULL AS refreshed
FROM goods g LEFT JOIN nets USING (goods_id)
