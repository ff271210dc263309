SELECT trade_id, trade_no, channel, order_amount, date_trunc('second', pay_time) AS pay_time, buyer_memo
FROM trades
WHERE delete_flag = 0
  AND ifnull(length(regexp_replace(COLUMNS('^(trade_no|channel|buyer_memo)$'), '[\x{10000}-\x{10FFFF}]', 'xx', 'g')), 0) <= 32767
