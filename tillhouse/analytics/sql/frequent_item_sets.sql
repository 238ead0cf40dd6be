WITH lines AS (
    SELECT DISTINCT (user_id, ga_session_id) AS basket, item_id FROM located SEMI JOIN shop_items USING (item_id)
    WHERE type = 'purchase' AND user_id IS NOT NULL AND ga_session_id IS NOT NULL
),
overall AS (SELECT count(DISTINCT basket) AS size, greatest(3, size * 0.0005) AS needed FROM lines),
twos AS (
    SELECT basket, [a.item_id, b.item_id] AS grown FROM lines a JOIN lines b USING (basket) WHERE a.item_id < b.item_id
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT needed FROM overall)
),
threes AS (
    SELECT basket, items || [item_id] AS grown FROM twos smaller(basket, items) JOIN lines USING (basket)
    WHERE item_id > items[-1] QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT needed FROM overall)
),
fours AS (
    SELECT basket, items || [item_id] AS grown FROM threes smaller(basket, items) JOIN lines USING (basket)
    WHERE item_id > items[-1] QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT needed FROM overall)
)
SELECT array_to_string(grown, ',') AS item_set, len(grown)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT size FROM overall) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY grown
