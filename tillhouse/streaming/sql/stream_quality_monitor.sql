SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS delivered, count(DISTINCT load_seq) AS inserts,
       count(DISTINCT load_seq) FILTER (coalesce(trim(country, ' '), '') = '') AS missing_country,
       count(DISTINCT load_seq) FILTER (e.item_id IS NOT NULL AND i.item_id IS NULL) AS unknown_item,
       count(DISTINCT load_seq) FILTER (e.user_id IS NOT NULL AND u.user_id IS NULL) AS unknown_user,
       count(DISTINCT load_seq) FILTER (e.date IS NULL) AS undated,
       count(DISTINCT load_seq) FILTER (received_at > e.date + INTERVAL 1 HOUR) AS late
FROM new_events e LEFT JOIN shop_items i ON i.item_id = e.item_id LEFT JOIN shop_users u ON u.user_id = e.user_id
GROUP BY hour_start
