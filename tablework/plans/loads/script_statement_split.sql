WITH script_lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS parts FROM upload_files WHERE file_type = 'sql')
),
marked AS (
    SELECT *, regexp_matches(line, ';[[:space:]]*$') AS closes FROM script_lines WHERE regexp_matches(line, '[^[:space:]]')
),
numbered AS (
    SELECT *, (sum(closes::INT) OVER (PARTITION BY file_id ORDER BY line_no) - closes::INT + 1)::BIGINT AS statement_no
    FROM marked
)
SELECT file_id, statement_no, string_agg(line, chr(10) ORDER BY line_no) AS statement_text,
       count(*) AS line_count, bool_or(closes) AS is_closed
FROM numbered GROUP BY 1, 2
