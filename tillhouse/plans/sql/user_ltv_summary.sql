SELECT user_id, ltv AS lifetime_value, count(*) AS total_sessions, sum(price_in_usd)::DECIMAL(20, 2) AS total_revenue,
       avg(price_in_usd) AS avg_purchase_value
FROM sales JOIN shop_users USING (user_id) WHERE ga_session_id IS NOT NULL GROUP BY ALL
