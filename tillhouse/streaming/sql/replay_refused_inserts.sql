WITH items AS (SELECT 1 AS test, * FROM shop_items UNION ALL BY NAME SELECT 2 AS test, * FROM merged_items),
users AS (SELECT 1 AS test, user_id FROM shop_users UNION ALL SELECT 2, user_id FROM merged_users),
tested AS (
    SELECT e.*, i.price_in_usd,
           CASE WHEN e.item_id IS NOT NULL AND i.item_id IS NULL THEN 'unknown_item'
                WHEN e.user_id IS NOT NULL AND u.user_id IS NULL THEN 'unknown_user'
                WHEN e.type IS DISTINCT FROM 'purchase' OR e.item_id IS NULL THEN NULL
                WHEN e.user_id IS NULL THEN 'no_user_id'
                WHEN i.price_in_usd IS NULL THEN 'no_price' END AS reason
    FROM (SELECT unnest([1, 2]) AS test, * FROM inserts) e
    LEFT JOIN items i ON i.test = e.test AND i.item_id = e.item_id
    LEFT JOIN users u ON u.test = e.test AND u.user_id = e.user_id
)
SELECT load_seq, a.user_id, a.item_id, a.type, a.date, a.reason, b.reason AS final_reason,
       CASE WHEN b.reason IS NULL AND b.type = 'purchase' THEN b.price_in_usd END AS price_in_usd
FROM tested a JOIN tested b USING (load_seq) WHERE a.test = 1 AND b.test = 2 AND a.reason IS NOT NULL
