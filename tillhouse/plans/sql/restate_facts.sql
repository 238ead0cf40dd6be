WITH earlier AS (
    SELECT load_seq, user_id, item_id, price_in_usd, brand, category, ltv
    FROM sales LEFT JOIN shop_users USING (user_id)
),
later AS (
    SELECT load_seq, user_id, item_id, price_in_usd, brand, category, ltv
    FROM clean JOIN merged_items USING (item_id) LEFT JOIN merged_users USING (user_id)
    WHERE type = 'purchase' AND user_id IS NOT NULL AND price_in_usd IS NOT NULL
)
SELECT load_seq,
       CASE WHEN e.price_in_usd IS NULL THEN 'inserted' WHEN l.price_in_usd IS NULL THEN 'deleted'
            WHEN load_seq IN (SELECT load_seq FROM (FROM earlier INTERSECT FROM later)) THEN 'unchanged'
            ELSE 'updated' END AS action,
       user_id, item_id, l.price_in_usd, l.brand, l.category, l.ltv,
       (coalesce(l.price_in_usd, 0) - coalesce(e.price_in_usd, 0))::DECIMAL(20, 2) AS revenue_change
FROM earlier e FULL JOIN later l USING (load_seq, user_id, item_id)
