WITH due AS (SELECT * FROM trades WHERE delete_flag = 0 AND order_status IN (1, 3, 4) AND pay_time IS NOT NULL),
booked AS (
    SELECT trade_id, count(*) AS entry_count, ifnull(sum(amount), 0)::DECIMAL(28,2) AS booked_amount,
           trade_id IN (SELECT trade_id FROM due) AS is_due
    FROM (SELECT DISTINCT * FROM settlements WHERE kind = 'cost' AND delete_flag = 0 AND trade_id IS NOT NULL)
    GROUP BY 1
)
SELECT trade_id, if(is_due, 'double', 'unexpected') AS finding, merchant_id, entry_count, booked_amount
FROM booked LEFT JOIN trades USING (trade_id) WHERE entry_count > 1 OR NOT is_due
UNION ALL
SELECT trade_id, 'missing', merchant_id, 0, 0 FROM due WHERE trade_id NOT IN (SELECT trade_id FROM booked)
