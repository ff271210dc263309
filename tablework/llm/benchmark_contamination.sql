WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), positions AS (
    SELECT is_item, id, unnest(words) AS word, unnest(range(len(words))) AS position FROM texts
), following AS (
    SELECT is_item, id, position,
           list(word) OVER (PARTITION BY is_item, id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM positions
), windows AS (
    SELECT id AS item_id, array_to_string(words, ' ') AS passage, len(words) AS size
    FROM following WHERE is_item AND (position = 0 OR len(words) = 10)
), passages AS (
    SELECT id, position, size, array_to_string(words[1:size], ' ') AS passage
    FROM following JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words) WHERE NOT is_item
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(position, position + size)) AS hit
    FROM passages JOIN windows USING (passage, size)
), totals AS (
    SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
