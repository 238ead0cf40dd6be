WITH added AS (
    SELECT user_id, item_id, max(date) AS last_added_at FROM located
    WHERE type = 'add_to_cart' AND user_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT user_id, item_id, last_added_at, bool_or(type = 'begin_checkout') AS reached_checkout, price_in_usd
FROM added JOIN shop_items USING (item_id) JOIN located USING (user_id, item_id)
WHERE date >= last_added_at GROUP BY ALL HAVING NOT bool_or(type IN ('purchase', 'remove_from_cart'))
