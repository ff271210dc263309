SELECT refund_id,
       CASE status WHEN 0 THEN 'open' WHEN 1 THEN 'confirmed' WHEN 2 THEN 'refused' ELSE 'unknown' END AS state,
       CASE WHEN back_num > 0 THEN 'return' WHEN back_money > 0 THEN 'money only' END AS request_kind
FROM refunds
