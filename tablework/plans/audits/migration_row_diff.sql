WITH backup AS (SELECT * FROM goods_bak QUALIFY row_number() OVER (PARTITION BY goods_id ORDER BY seq_no DESC) = 1),
compared AS (
    SELECT g.goods_id AS table_id, b.goods_id AS backup_id, concat_ws(',',
        CASE WHEN g.goods_name IS DISTINCT FROM b.goods_name THEN 'goods_name' END,
        CASE WHEN g.article_no IS DISTINCT FROM b.article_no THEN 'article_no' END,
        CASE WHEN g.supplier_price IS DISTINCT FROM b.supplier_price THEN 'supplier_price' END,
        CASE WHEN g.new_time IS DISTINCT FROM b.new_time THEN 'new_time' END) AS changes
    FROM goods g FULL JOIN backup b ON b.goods_id = g.goods_id
)
SELECT ifnull(table_id, backup_id) AS goods_id,
       CASE WHEN backup_id IS NULL THEN 'only_table' WHEN table_id IS NULL THEN 'only_backup'
            WHEN changes = '' THEN 'same' ELSE 'changed' END AS verdict,
       CASE WHEN table_id = backup_id THEN changes END AS changed_columns
FROM compared
