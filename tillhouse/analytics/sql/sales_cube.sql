SELECT grouping(country, device, category, month_start)::INT AS rolled_up, country, device, category, month_start,
       count(*) AS purchases, count(DISTINCT user_id) AS buyers, sum(price_in_usd)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM sales)
GROUP BY CUBE (country, device, category, month_start) HAVING purchases > 0
