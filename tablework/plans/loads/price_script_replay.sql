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
),
parsed AS (
    SELECT file_id, statement_no, regexp_extract(
        regexp_replace(string_agg(line, ' ' ORDER BY line_no), '[[:space:]]+', ' ', 'g'),
        '^ ?UPDATE goods SET supplier_price=(\d{1,16}\.\d\d) WHERE goods_id="(\d+)"; ?$', ['price', 'id']) AS found
    FROM numbered WHERE NOT regexp_matches(line, '^[[:space:]]*--') GROUP BY 1, 2
),
updates AS (
    SELECT try_cast(found.id AS BIGINT) AS goods_id, count(*) AS update_count, max(file_id) AS last_file_id,
           last(try_cast(found.price AS DECIMAL(18,2)) ORDER BY file_id, statement_no) AS price
    FROM parsed GROUP BY 1
)
SELECT goods_id, ifnull(price, supplier_price) AS supplier_price, ifnull(update_count, 0) AS update_count, last_file_id
FROM goods LEFT JOIN updates USING (goods_id)
