SELECT i.category,
       CASE WHEN i.price_in_usd >= 100 THEN '100_up'
            WHEN i.price_in_usd >= 50 THEN '50_to_100'
            WHEN i.price_in_usd >= 25 THEN '25_to_50'
            WHEN i.price_in_usd >= 10 THEN '10_to_25'
            ELSE 'under_10' END AS price_band,
       count(DISTINCT i.item_id) AS listed_items, count(DISTINCT s.item_id) AS sold_items,
       count(s.item_id) AS purchases,
       coalesce(sum(s.price_in_usd), 0)::DECIMAL(20, 2) AS revenue
FROM shop_items i LEFT JOIN sales s ON s.item_id = i.item_id
WHERE i.price_in_usd IS NOT NULL GROUP BY ALL
