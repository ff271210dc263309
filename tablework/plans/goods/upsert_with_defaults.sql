WITH nets AS (
    SELECT l.goods_id,
           sum(ifnull(num, 0) - ifnull((SELECT sum(back_num) FROM refunds r WHERE r.line_id = l.line_id), 0))::BIGINT AS net
    FROM trade_lines l JOIN trades t USING (trade_id)
    WHERE t.order_type IN (2, 3, 4, 5, 7) AND l.goods_id IS NOT NULL
    GROUP BY 1
)
SELECT g.* REPLACE (ifnull(net, real_sales_num) AS real_sales_num), if(net IS NULL, 'kept', 'updated') AS outcome
FROM goods g LEFT JOIN nets USING (goods_id)
UNION ALL BY NAME
SELECT goods_id, net AS real_sales_num, 0 AS category_id, 0 AS supplier_id, 0 AS type_id, 0 AS brand_id,
       '' AS goods_name, '' AS article_no, TIMESTAMP '1991-01-01' AS new_time,
       TIMESTAMP '1991-01-01' AS carriage_time, 'inserted' AS outcome
FROM nets WHERE goods_id NOT IN (SELECT goods_id FROM goods)
