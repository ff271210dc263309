WITH matched AS (
    SELECT t.trade_id, t.merchant_id, t.order_amount AS amount, max(s.amount) AS booked,
           count(DISTINCT s.entry_id) AS match_count,
           CASE WHEN match_count > 1 THEN 'several_matches'
                WHEN abs(t.order_amount) > 99999999.99 OR abs(booked) > 99999999.99 THEN 'overflow'
                ELSE 'ok' END AS verdict
    FROM trades t
    LEFT JOIN settlements s ON s.kind = 'cost' AND s.trade_id = t.trade_id AND s.merchant_id = t.merchant_id
    WHERE t.order_status IN (1, 3, 4)
    GROUP BY 1, 2, 3
)
SELECT trade_id, merchant_id,
       (CASE WHEN verdict = 'ok' THEN amount END)::DECIMAL(10, 2) AS order_amount,
       (CASE WHEN verdict = 'ok' THEN booked END)::DECIMAL(10, 2) AS cost,
       match_count, verdict
FROM matched
