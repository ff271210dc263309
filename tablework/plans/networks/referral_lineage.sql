WITH RECURSIVE ancestors AS (
    SELECT merchant_id, merchant_id AS ancestor, referrer_id AS onward, [merchant_id] AS visited FROM merchants
    UNION ALL
    SELECT a.merchant_id, m.merchant_id, m.referrer_id, list_append(visited, m.merchant_id)
    FROM ancestors a JOIN merchants m ON m.merchant_id = a.onward
    WHERE NOT list_contains(visited, m.merchant_id)
),
farthest AS (
    SELECT *, ifnull(list_contains(visited, onward), false) AS loops FROM ancestors
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY len(visited) DESC) = 1
)
SELECT merchant_id, if(loops, NULL, ancestor) AS root_id, if(loops, NULL, len(visited) - 1)::INT AS depth,
       CASE WHEN NOT loops THEN 'rooted' WHEN onward = merchant_id THEN 'in_loop' ELSE 'below_loop' END AS chain_state
FROM farthest
