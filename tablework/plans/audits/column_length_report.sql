WITH cells AS (
    SELECT 'merchants' AS table_name, * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM merchants) ON COLUMNS(*))
    UNION ALL SELECT 'guides', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM guides) ON COLUMNS(*))
    UNION ALL SELECT 'members', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM members) ON COLUMNS(*))
    UNION ALL SELECT 'goods', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM goods) ON COLUMNS(*))
    UNION ALL SELECT 'goods_skus', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM goods_skus) ON COLUMNS(*))
    UNION ALL SELECT 'goods_bak', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM goods_bak) ON COLUMNS(*))
    UNION ALL SELECT 'trades', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM trades) ON COLUMNS(*))
    UNION ALL SELECT 'trade_lines', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM trade_lines) ON COLUMNS(*))
    UNION ALL SELECT 'refunds', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM refunds) ON COLUMNS(*))
    UNION ALL SELECT 'settlements', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM settlements) ON COLUMNS(*))
),
longest AS (
    SELECT c.table_name, c.column_name, max(strlen(cells.value)) AS bytes, max(length(cells.value)) AS chars
    FROM information_schema.columns c
    LEFT JOIN cells ON cells.table_name = c.table_name AND cells.name = c.column_name
    WHERE c.data_type = 'VARCHAR' AND c.table_name IN ('merchants', 'guides', 'members', 'goods', 'goods_skus',
                                                       'goods_bak', 'trades', 'trade_lines', 'refunds', 'settlements')
    GROUP BY 1, 2
)
SELECT code, main_name AS table_name, sub_name AS column_name, declared_bytes,
       if(l.table_name IS NULL, -1, bytes) AS actual_bytes, if(l.table_name IS NULL, -1, chars) AS actual_chars
FROM lookups LEFT JOIN longest l ON l.table_name = main_name AND l.column_name = sub_name
WHERE kind = 'varchar'
