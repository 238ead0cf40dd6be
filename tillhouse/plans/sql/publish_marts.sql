WITH covered AS (SELECT * FROM sales WHERE ga_session_id IS NOT NULL),
marts(mart, row_count, revenue) AS (
    SELECT 'customer_purchase_summary', count(DISTINCT (user_id, country, device)), sum(price_in_usd) FROM covered
    UNION ALL
    SELECT 'sales_by_item_category', count(DISTINCT (category, name, brand)), sum(price_in_usd) FROM covered
    UNION ALL
    SELECT 'user_ltv_summary', count(DISTINCT user_id), sum(price_in_usd) FROM covered JOIN shop_users USING (user_id)
)
SELECT mart, row_count, coalesce(revenue, 0)::DECIMAL(20, 2) AS revenue,
       ((SELECT coalesce(sum(price_in_usd), 0) FROM sales) - coalesce(revenue, 0))::DECIMAL(20, 2) AS revenue_left_out
FROM marts
