SELECT c.user_id, c.item_id, c.date AS carted_at, min(p.date) AS purchased_at, count(p.date) > 0 AS converted
FROM (FROM on_time WHERE type = 'add_to_cart' AND user_id IS NOT NULL AND item_id IS NOT NULL) c
LEFT JOIN (FROM on_time WHERE type = 'purchase') p
    ON p.user_id = c.user_id AND p.item_id = c.item_id AND p.date BETWEEN c.date AND c.date + INTERVAL 1 HOUR
GROUP BY ALL
