SELECT 'fact_sales' AS table_name, count(*) AS row_count, coalesce(sum(price_in_usd), 0)::DECIMAL(20, 2) AS revenue
FROM sales
UNION ALL SELECT 'events_with_missing_country', count(*), NULL FROM shop_events ANTI JOIN located USING (load_seq)
UNION ALL SELECT 'clean_events', count(*), NULL FROM clean
UNION ALL SELECT 'dim_users', count(*), NULL FROM shop_users
UNION ALL SELECT 'dim_item', count(*), NULL FROM shop_items
UNION ALL SELECT 'dim_date', count(DISTINCT date), NULL FROM clean
