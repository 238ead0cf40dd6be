SELECT user_id, country, device, count(DISTINCT ga_session_id) AS total_sessions,
       sum(price_in_usd)::DECIMAL(20, 2) AS total_revenue, avg(price_in_usd) AS avg_purchase_value
FROM sales WHERE ga_session_id IS NOT NULL GROUP BY ALL
