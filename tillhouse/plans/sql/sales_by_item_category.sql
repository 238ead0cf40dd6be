SELECT category, name, brand, count(*) AS purchase_count, sum(price_in_usd)::DECIMAL(20, 2) AS total_revenue,
       avg(price_in_usd) AS avg_item_price
FROM sales WHERE ga_session_id IS NOT NULL GROUP BY ALL
