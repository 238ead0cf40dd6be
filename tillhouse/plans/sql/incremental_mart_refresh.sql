SELECT user_id, country, device, count(DISTINCT ga_session_id) AS total_sessions,
       sum(price_in_usd)::DECIMAL(20, 2) AS total_revenue, avg(price_in_usd) AS avg_purchase_value,
       CASE WHEN bool_and(origin = 'feed') THEN 'inserted'
            WHEN bool_or(origin = 'feed') THEN 'updated'
            ELSE 'unchanged' END AS action
FROM sales_with_feed WHERE ga_session_id IS NOT NULL GROUP BY user_id, country, device
