WITH spellings AS (
    SELECT field, spelling, count(*) AS uses
    FROM (UNPIVOT shop_items ON category, name, brand INTO NAME field VALUE spelling) GROUP BY ALL
),
choices AS (
    SELECT field, spelling,
           first(spelling)
           OVER (PARTITION BY field, lower(strip_accents(spelling)) ORDER BY uses DESC, spelling) AS best
    FROM spellings
),
bought AS (
    SELECT DISTINCT user_id, ga_session_id, item_id, lower(strip_accents(device)), date FROM located
    WHERE lower(strip_accents(type)) = 'purchase' AND user_id IS NOT NULL AND ga_session_id IS NOT NULL
)
SELECT c.best AS category, n.best AS name, b.best AS brand, count(*) AS purchase_count,
       sum(price_in_usd)::DECIMAL(20, 2) AS total_revenue, avg(price_in_usd) AS avg_item_price
FROM bought JOIN shop_items i USING (item_id)
LEFT JOIN choices c ON c.field = 'category' AND c.spelling = i.category
LEFT JOIN choices n ON n.field = 'name' AND n.spelling = i.name
LEFT JOIN choices b ON b.field = 'brand' AND b.spelling = i.brand
WHERE price_in_usd IS NOT NULL GROUP BY c.best, n.best, b.best
