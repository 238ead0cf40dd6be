SELECT date::DATE AS sale_day, category, count(*) AS purchases, sum(price_in_usd)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT DISTINCT user_id, ga_session_id, item_id, device, date FROM new_events
    WHERE type = 'purchase' AND user_id IS NOT NULL AND date IS NOT NULL AND trim(country, ' ') <> ''
)
JOIN shop_items USING (item_id) WHERE price_in_usd IS NOT NULL GROUP BY ALL
