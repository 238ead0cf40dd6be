WITH bought AS (FROM inserts WHERE type = 'purchase'),
item_seen AS (
    SELECT b.load_seq, s.price_in_usd, s.brand, s.category,
           CASE WHEN b.item_id IS NULL THEN 'no_item_id' WHEN s.item_id IS NULL THEN 'unknown_item'
                WHEN b.user_id IS NULL THEN 'no_user_id' WHEN s.price_in_usd IS NULL THEN 'no_price'
                ELSE 'loaded' END AS status
    FROM bought b LEFT JOIN (FROM shop_items UNION ALL BY NAME FROM item_updates) s
      ON s.item_id = b.item_id AND coalesce(s.changed_at <= b.received_at, true)
    QUALIFY row_number() OVER (PARTITION BY b.load_seq ORDER BY s.changed_at DESC NULLS LAST, s.load_seq DESC) = 1
),
user_seen AS (
    SELECT b.load_seq, s.ltv
    FROM bought b JOIN (FROM shop_users UNION ALL BY NAME FROM user_updates) s
      ON s.user_id = b.user_id AND coalesce(s.changed_at <= b.received_at, true)
    QUALIFY row_number() OVER (PARTITION BY b.load_seq ORDER BY s.changed_at DESC NULLS LAST, s.load_seq DESC) = 1
),
loaded AS (FROM item_seen LEFT JOIN user_seen USING (load_seq) WHERE status = 'loaded')
SELECT load_seq, i.status, user_id, item_id, date AS date_id, l.price_in_usd, l.brand, l.category, l.ltv
FROM bought JOIN item_seen i USING (load_seq) LEFT JOIN loaded l USING (load_seq)
