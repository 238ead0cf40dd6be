WITH lines AS (
    SELECT DISTINCT (user_id, ga_session_id) AS basket, item_id FROM located SEMI JOIN shop_items USING (item_id)
    WHERE type = 'purchase' AND user_id IS NOT NULL AND ga_session_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS held_by FROM lines)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets, a.held_by AS baskets_a, b.held_by AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM lines) / (a.held_by * b.held_by) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.item_id < b.item_id
GROUP BY item_a, item_b, baskets_a, baskets_b HAVING baskets >= 2
