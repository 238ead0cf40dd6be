WITH merged AS (
    SELECT item_id, name, brand, variant, category, price_in_usd
    FROM (FROM shop_items UNION ALL BY NAME FROM item_updates) WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC NULLS LAST, load_seq DESC) = 1
)
SELECT *, 'unchanged' AS action FROM (FROM merged INTERSECT FROM shop_items)
UNION ALL
SELECT *, if(item_id IN (SELECT item_id FROM shop_items), 'updated', 'inserted')
FROM (FROM merged EXCEPT FROM shop_items)
