WITH purchases AS (
    SELECT DISTINCT user_id, ga_session_id, item_id, device, date FROM on_time
    WHERE type = 'purchase' AND user_id IS NOT NULL AND item_id IS NOT NULL AND trim(country, ' ') <> ''
)
SELECT date::DATE AS sale_day, category, count(*) AS purchases, sum(price_in_usd)::DECIMAL(20, 2) AS revenue
FROM purchases JOIN shop_items USING (item_id)
WHERE price_in_usd IS NOT NULL
  AND date::DATE + INTERVAL 1 DAY <= (SELECT max(date) FROM purchases) - INTERVAL 48 HOUR - INTERVAL 1 SECOND
GROUP BY ALL
