WITH states AS (FROM shop_items UNION ALL BY NAME FROM item_updates),
latest AS (
    SELECT item_id, price_in_usd AS price_now FROM states
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC NULLS LAST, load_seq DESC) = 1
)
SELECT e.load_seq, e.item_id, e.date, s.price_in_usd AS price_then, s.changed_at AS price_since, price_now
FROM inserts e
LEFT JOIN latest ON latest.item_id = e.item_id
LEFT JOIN states s ON s.item_id = e.item_id AND coalesce(s.changed_at, '-infinity') <= e.date
WHERE type = 'purchase' AND e.item_id IS NOT NULL AND e.date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.load_seq ORDER BY s.changed_at DESC NULLS LAST, s.load_seq DESC) = 1
