WITH findings AS (
    SELECT load_seq, user_id IS NULL AS user_id_null, item_id IS NULL AS item_id_null,
           EXISTS (FROM shop_items i WHERE i.item_id = p.item_id AND price_in_usd IS NULL) AS price_null,
           user_id IS NOT NULL AND NOT EXISTS (FROM shop_users u WHERE u.user_id = p.user_id) AS user_key,
           item_id IS NOT NULL AND NOT EXISTS (FROM shop_items i WHERE i.item_id = p.item_id) AS item_key,
           date IS NOT NULL AND NOT EXISTS (FROM located e WHERE e.date = p.date) AS date_key
    FROM inserts p WHERE type = 'purchase'
),
broken AS (SELECT load_seq, name AS rule_name FROM (UNPIVOT findings ON COLUMNS(* EXCLUDE load_seq)) WHERE value)
SELECT rule_name, count(load_seq) AS violations, (SELECT count(*) FROM findings) AS checked,
       min(load_seq) AS first_load_seq
FROM unnest(['user_id_null', 'item_id_null', 'price_null', 'user_key', 'item_key', 'date_key']) rules(rule_name)
LEFT JOIN broken USING (rule_name) GROUP BY rule_name
