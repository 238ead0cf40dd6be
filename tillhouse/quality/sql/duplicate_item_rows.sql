SELECT *, count(*) AS duplicate_count
FROM (FROM shop_items UNION ALL SELECT * EXCLUDE (load_seq, changed_at) FROM item_updates)
GROUP BY ALL HAVING duplicate_count > 1
