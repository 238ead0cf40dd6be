SELECT *, count(*) AS duplicate_count
FROM (FROM shop_users UNION ALL SELECT * EXCLUDE (load_seq, changed_at) FROM user_updates)
GROUP BY ALL HAVING duplicate_count > 1
