SELECT *, (sum(revenue) OVER (PARTITION BY country))::DECIMAL(20, 2) AS country_revenue
FROM (SELECT country, device, sum(price_in_usd)::DECIMAL(20, 2) AS revenue, count(*) AS purchases
      FROM sales GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY country ORDER BY revenue DESC, device NULLS LAST) = 1
