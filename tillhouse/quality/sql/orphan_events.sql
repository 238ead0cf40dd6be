SELECT load_seq, 'item_id' AS key_column, item_id AS missing_id, type, date
FROM shop_events ANTI JOIN shop_items USING (item_id) WHERE item_id IS NOT NULL
UNION ALL
SELECT load_seq, 'user_id', user_id, type, date
FROM shop_events ANTI JOIN shop_users USING (user_id) WHERE user_id IS NOT NULL
