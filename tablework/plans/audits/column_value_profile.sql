WITH cells AS (
    SELECT 'members' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM members)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'goods', * FROM (SELECT COLUMNS(*)::VARCHAR FROM goods)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'trades', * FROM (SELECT COLUMNS(*)::VARCHAR FROM trades)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'settlements', * FROM (SELECT COLUMNS(*)::VARCHAR FROM settlements)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count, ifnull(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count, ifnull(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       count(cell) = sum(n) AS is_key
FROM (SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY 1, 2
