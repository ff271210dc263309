SELECT merchant_id, coalesce(COLUMNS('^((?:cost|subsidy|profit)_.*)$'), 0)::DECIMAL(28,2) AS '\1'
FROM (
    SELECT merchant_id,
           sum(amount) FILTER (kind = 'cost') AS cost_total,
           sum(amount) FILTER (kind = 'cost' AND state IN (1, 3, 4)) AS cost_open,
           sum(amount) FILTER (kind = 'cost' AND state = 5) AS cost_settled,
           sum(amount) FILTER (kind = 'subsidy') AS subsidy_total,
           sum(amount) FILTER (kind = 'subsidy' AND state IN (2, 4, 6, 7)) AS subsidy_open,
           sum(amount) FILTER (kind = 'profit') AS profit_total,
           sum(amount) FILTER (kind = 'profit' AND state IN (2, 4, 6, 7)) AS profit_open,
           sum(amount) FILTER (kind = 'profit' AND state = 1) AS profit_unconfirmed,
           sum(amount) FILTER (kind = 'profit' AND state IN (2, 6)) AS profit_confirmed,
           sum(amount) FILTER (kind = 'profit' AND state IN (4, 7)) AS profit_applying,
           sum(amount) FILTER (kind = 'profit' AND state = 5) AS profit_settled
    FROM settlements
    WHERE delete_flag = 0 AND is_show = 1 AND (kind IN ('cost', 'subsidy') OR (kind = 'profit' AND is_self = 0))
    GROUP BY 1
)
