WITH weekly AS (
    SELECT date_trunc('week', t.creation_time)::DATE AS week_start, goods_id, category_id,
           sum(ifnull(num, 0))::BIGINT AS sold_units,
           sum(ifnull((SELECT sum(back_num) FROM refunds r WHERE r.line_id = l.line_id), 0))::BIGINT AS returned_units
    FROM trade_lines l JOIN trades t USING (trade_id) JOIN goods USING (goods_id)
    WHERE t.order_type IN (2, 3, 4, 5, 7) AND t.creation_time IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT week_start, goods_id, category_id,
       (row_number() OVER (PARTITION BY week_start, category_id ORDER BY sold_units - returned_units DESC, goods_id))::INT AS place,
       sold_units, returned_units, sold_units - returned_units AS net_units
FROM weekly QUALIFY place <= 10
