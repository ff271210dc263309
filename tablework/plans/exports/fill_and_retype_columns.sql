SELECT trade_id, (ifnull(order_amount, 0)::DECIMAL(28,2) * 100)::BIGINT AS amount_cents, ifnull(post_fee, 0) AS postage,
       ifnull(t.list_fee, 0) AS list_fee,
       CASE WHEN regexp_full_match(online_type, ' *[+-]?[0-9]{1,9} *') THEN online_type::INT END AS online_code,
       buyer_memo AS memo, pay_time::DATE AS pay_day, t.list_fee AS list_fee_raw,
       online_type IS NOT NULL AND online_code IS NULL AS cast_failed
FROM trades t
