WITH touched AS (
    SELECT item_id, list(type) AS types FROM located
    WHERE user_id IS NOT NULL AND ga_session_id IS NOT NULL GROUP BY item_id, user_id, ga_session_id
)
SELECT item_id, name, variant, count(*) FILTER (list_contains(types, 'view_item')) AS viewed,
       count(*) FILTER (list_contains(types, 'add_to_cart')) AS carted,
       count(*) FILTER (list_contains(types, 'purchase')) AS bought,
       count(*) FILTER (list_has_all(types, ['add_to_cart', 'purchase'])) AS carted_and_bought,
       carted_and_bought / nullif(carted, 0) AS cart_conversion
FROM shop_items LEFT JOIN touched USING (item_id) GROUP BY item_id, name, variant
