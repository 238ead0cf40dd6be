SELECT country, device, count(*) AS orders, sum(units)::BIGINT AS purchases, sum(value)::DECIMAL(20, 2) AS revenue,
       avg(value) AS avg_order_value, max(value)::DECIMAL(20, 2) AS max_order_value, avg(units) AS avg_order_units
FROM (
    SELECT country, device, count(*) AS units, sum(price_in_usd) AS value
    FROM sales WHERE date IS NOT NULL GROUP BY country, device, user_id, ga_session_id, date
)
GROUP BY country, device
