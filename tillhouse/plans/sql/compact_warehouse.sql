SELECT table_name, date::DATE AS event_day, count(*) AS row_count, count(DISTINCT user_id) AS users,
       sum(price_in_usd)::DECIMAL(20, 2) AS revenue, 1::BIGINT AS files
FROM (
    SELECT 'events' AS table_name, * FROM (FROM shop_events UNION ALL BY NAME FROM inserts)
    UNION ALL BY NAME SELECT 'fact_sales' AS table_name, * FROM sales_and_inserted
)
GROUP BY table_name, event_day
