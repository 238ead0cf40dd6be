WITH dated AS (SELECT category, date::DATE AS day, price_in_usd FROM sales WHERE date IS NOT NULL),
grid AS (
    SELECT category, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM dated))::DATE AS sale_day
    FROM (SELECT DISTINCT category FROM dated)
)
SELECT grid.category, sale_day, count(*) FILTER (day = sale_day) AS purchases,
       coalesce(sum(price_in_usd) FILTER (day = sale_day), 0)::DECIMAL(20, 2) AS revenue,
       coalesce(sum(price_in_usd) FILTER (day BETWEEN sale_day - 6 AND sale_day), 0)::DECIMAL(20, 2) AS revenue_7d,
       coalesce(sum(price_in_usd) FILTER (day <= sale_day), 0)::DECIMAL(20, 2) AS revenue_to_date
FROM grid JOIN dated ON grid.category IS NOT DISTINCT FROM dated.category GROUP BY grid.category, sale_day
