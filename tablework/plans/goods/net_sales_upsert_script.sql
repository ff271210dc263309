WITH nets AS (
    SELECT l.goods_id,
           sum(ifnull(num, 0) - ifnull((SELECT sum(back_num) FROM refunds r WHERE r.line_id = l.line_id), 0))::BIGINT AS net
    FROM trade_lines l JOIN trades t USING (trade_id)
    WHERE t.order_type IN (2, 3, 4, 5, 7) AND l.goods_id IS NOT NULL
    GROUP BY 1
)
SELECT goods_id, net AS net_units, sharding_key,
       '(' || goods_id || ', ' || net || ', ' || ifnull(sharding_key::VARCHAR, 'NULL')
           || ', 0, 0, 0, 0, "", "1991-01-01", "1991-01-01", "")' AS value_text,
       (row_number() OVER (ORDER BY goods_id) - 1) // 10000 + 1 AS statement_no
FROM nets JOIN goods USING (goods_id)
