WITH entries AS (
    SELECT DISTINCT file_id, file_name, trim(line, ' ' || chr(9) || chr(13)) AS entry
    FROM (SELECT *, unnest(string_split(body, chr(10))) AS line FROM upload_files WHERE file_type = 'ids')
    WHERE entry <> ''
)
SELECT u.file_id, u.file_name AS list_name, count(DISTINCT entry) AS entry_count,
       count(entry) FILTER (m.merchant_id IS NULL) AS unknown_entries, count(DISTINCT m.merchant_id) AS merchant_count,
       count(trade_id) AS order_count, ifnull(sum(order_amount), 0)::DECIMAL(28,2) AS amount,
       count(DISTINCT member_id) AS buyers
FROM upload_files u
LEFT JOIN entries e ON e.file_id = u.file_id
LEFT JOIN merchants m ON account_no = entry
LEFT JOIN trades t ON t.merchant_id = m.merchant_id AND t.delete_flag = 0 AND order_status IN (1, 3, 4)
                      AND pay_time IS NOT NULL
WHERE file_type = 'ids'
GROUP BY 1, 2
