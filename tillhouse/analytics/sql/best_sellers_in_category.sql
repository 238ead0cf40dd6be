SELECT category,
       (row_number() OVER (
           PARTITION BY category ORDER BY count(*) DESC, sum(price_in_usd) DESC, name NULLS LAST, brand NULLS LAST
       ))::INT AS place,
       name, brand, count(*) AS purchases, sum(price_in_usd)::DECIMAL(20, 2) AS revenue
FROM sales GROUP BY category, name, brand QUALIFY place <= 3
