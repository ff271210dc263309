SELECT file_id, file_name, octet_length(content) AS byte_count,
       count(*) OVER copies AS copy_count,
       first_value(file_id) OVER (copies ORDER BY upload_time NULLS LAST, file_id) AS first_file_id,
       first_file_id <> file_id AS is_repeat
FROM (SELECT *, coalesce(workbook, encode(body)) AS content FROM upload_files)
WINDOW copies AS (PARTITION BY content, CASE WHEN content IS NULL THEN file_id END)
