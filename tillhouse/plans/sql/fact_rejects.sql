SELECT load_seq,
       CASE WHEN e.item_id IS NULL THEN 'no_item_id'
            WHEN i.item_id IS NULL THEN 'unknown_item'
            WHEN user_id IS NULL THEN 'no_user_id'
            ELSE 'no_price' END AS reason,
       user_id, e.item_id, date, price_in_usd
FROM clean e LEFT JOIN shop_items i ON e.item_id = i.item_id
WHERE type = 'purchase' AND load_seq NOT IN (SELECT load_seq FROM sales)
