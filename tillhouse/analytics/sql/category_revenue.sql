SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share,
       (dense_rank() OVER (ORDER BY revenue DESC))::INT AS revenue_rank
FROM (SELECT category, count(*) AS purchases, sum(price_in_usd)::DECIMAL(20, 2) AS revenue FROM sales GROUP BY ALL)
