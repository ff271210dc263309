WITH entries AS (
    SELECT DISTINCT file_id, file_name, trim(line, ' ' || chr(9) || chr(13)) AS entry
    FROM (SELECT *, unnest(string_split(body, chr(10))) AS line FROM upload_files WHERE file_type = 'ids')
    WHERE entry <> ''
)
SELECT file_id, trade_id, file_name AS list_name, account_no, trade_no, order_amount,
       date_trunc('second', pay_time) AS pay_time
FROM entries JOIN merchants ON account_no = entry JOIN trades USING (merchant_id)
