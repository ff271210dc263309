WITH versions AS (SELECT DISTINCT goods_id, seq_no, supplier_price FROM goods_bak),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY goods_id ORDER BY seq_no)
              - row_number() OVER (PARTITION BY goods_id, supplier_price ORDER BY seq_no) AS island
    FROM versions
),
periods AS (
    SELECT goods_id, supplier_price, min(seq_no) AS from_seq, count(*) AS version_count
    FROM islands GROUP BY goods_id, supplier_price, island
)
SELECT goods_id, (row_number() OVER w)::INT AS period_no, supplier_price, from_seq, lead(from_seq) OVER w AS to_seq,
       version_count, lead(from_seq) OVER w IS NULL AS is_current
FROM periods WINDOW w AS (PARTITION BY goods_id ORDER BY from_seq)
