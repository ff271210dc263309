SELECT text_column, row_id, length(content)::INT AS char_count, strlen(content)::INT AS byte_count,
       length(content) > width AS too_long, regexp_matches(content, '[\x{10000}-\x{10FFFF}]') AS has_wide_char
FROM (
    SELECT 'merchants.merchant_name' AS text_column, merchant_id AS row_id, merchant_name AS content, 60 AS width
    FROM merchants
    UNION ALL SELECT 'members.nick', member_id, nick, 30 FROM members
    UNION ALL SELECT 'goods.goods_name', goods_id, goods_name, 100 FROM goods
    UNION ALL SELECT 'trades.buyer_memo', trade_id, buyer_memo, 255 FROM trades
)
WHERE too_long OR has_wide_char
