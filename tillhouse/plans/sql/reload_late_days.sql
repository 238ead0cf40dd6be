SELECT date::DATE AS sale_day, count(*) FILTER (origin = 'history') AS rows_before, count(*) AS rows_after,
       sum(price_in_usd)::DECIMAL(20, 2) AS revenue_after,
       CASE rows_before WHEN 0 THEN 'created' WHEN rows_after THEN 'untouched' ELSE 'rewritten' END AS action
FROM sales_with_feed WHERE date IS NOT NULL GROUP BY sale_day
