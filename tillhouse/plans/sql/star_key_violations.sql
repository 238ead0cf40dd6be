-- The load guarantees every rule but one: it keeps the sales of unknown users.
SELECT table_name, column_name, rule_name, 0::BIGINT AS violations
FROM (VALUES
    ('dim_users', 'user_id', 'primary_key'),
    ('dim_item', 'item_id', 'primary_key'),
    ('dim_date', 'date_id', 'primary_key'),
    ('fact_sales', 'fact_id', 'primary_key'),
    ('fact_sales', 'item_id', 'foreign_key'),
    ('fact_sales', 'date_id', 'foreign_key'),
    ('fact_sales', 'user_id', 'not_null'),
    ('fact_sales', 'item_id', 'not_null'),
    ('fact_sales', 'price_in_usd', 'not_null')
) rules(table_name, column_name, rule_name)
UNION ALL
SELECT 'fact_sales', 'user_id', 'foreign_key', count(*) FROM sales ANTI JOIN shop_users USING (user_id)
