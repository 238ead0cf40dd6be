WITH stacked AS (
    SELECT 'items' AS table_name, item_id AS key_value, * FROM (FROM shop_items UNION ALL BY NAME FROM item_updates)
    UNION ALL BY NAME
    SELECT 'users' AS table_name, user_id AS key_value, * FROM (FROM shop_users UNION ALL BY NAME FROM user_updates)
)
SELECT table_name, key_value, if(key_value IS NULL, 'missing', 'repeated') AS problem, count(*) AS row_count,
       count(DISTINCT (name, brand, variant, category, price_in_usd, ltv, date)) AS versions
FROM stacked GROUP BY table_name, key_value HAVING row_count > 1 OR key_value IS NULL
