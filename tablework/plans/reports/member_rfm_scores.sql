WITH buyers AS (
    SELECT member_id, (DATE '2018-07-01' - max(creation_time)::DATE)::INT AS idle_days, count(*) AS order_num,
           ifnull(sum(order_amount), 0)::DECIMAL(28,2) AS spend
    FROM trades
    WHERE member_id IS NOT NULL AND creation_time IS NOT NULL AND channel = 'store'
      AND channel_status IN ('WAIT_SELLER_SEND_GOODS', 'WAIT_BUYER_CONFIRM_GOODS', 'TRADE_FINISHED')
    GROUP BY 1
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY idle_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_num) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
