SELECT key_column,
       translate(rtrim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_key,
       count(*) AS row_count, count(DISTINCT spelling) AS spellings, min(id) AS first_id
FROM (
    SELECT 'merchants.account_no' AS key_column, account_no AS spelling, merchant_id AS id FROM merchants
    UNION ALL SELECT 'guides.guide_no', guide_no, guide_id FROM guides
    UNION ALL SELECT 'goods.article_no', article_no, goods_id FROM goods
    UNION ALL SELECT 'trades.trade_no', trade_no, trade_id FROM trades
)
WHERE spelling IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
