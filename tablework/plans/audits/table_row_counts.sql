SELECT 'merchants' AS table_name, count(*) AS row_count FROM merchants
UNION ALL SELECT 'guides', count(*) FROM guides
UNION ALL SELECT 'members', count(*) FROM members
UNION ALL SELECT 'goods', count(*) FROM goods
UNION ALL SELECT 'goods_skus', count(*) FROM goods_skus
UNION ALL SELECT 'goods_bak', count(*) FROM goods_bak
UNION ALL SELECT 'trades', count(*) FROM trades
UNION ALL SELECT 'trade_lines', count(*) FROM trade_lines
UNION ALL SELECT 'refunds', count(*) FROM refunds
UNION ALL SELECT 'settlements', count(*) FROM settlements
