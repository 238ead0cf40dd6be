WITH sold AS (FROM sales_and_inserted WHERE ga_session_id IS NOT NULL),
marts AS (
    SELECT 'customer_purchase_summary' AS mart, user_id, country, device, count(DISTINCT ga_session_id) AS total_count,
           sum(price_in_usd) AS revenue, avg(price_in_usd) AS avg_value
    FROM sold GROUP BY user_id, country, device
    UNION ALL BY NAME
    SELECT 'sales_by_item_category' AS mart, category, name, brand, count(*) AS total_count,
           sum(price_in_usd) AS revenue, avg(price_in_usd) AS avg_value
    FROM sold GROUP BY category, name, brand
    UNION ALL BY NAME
    SELECT 'user_ltv_summary' AS mart, user_id, ltv, count(*) AS total_count,
           sum(price_in_usd) AS revenue, avg(price_in_usd) AS avg_value
    FROM sold JOIN shop_users USING (user_id) GROUP BY user_id, ltv
)
SELECT mart, user_id, country, device, category, name, brand, ltv AS lifetime_value, total_count,
       revenue::DECIMAL(20, 2) AS total_revenue, avg_value
FROM marts
