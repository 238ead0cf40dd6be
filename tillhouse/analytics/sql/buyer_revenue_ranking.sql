SELECT *, row_number() OVER best_first AS place, (sum(revenue) OVER best_first)::DECIMAL(20, 2) AS cumulative_revenue,
       sum(revenue) OVER best_first / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (SELECT user_id, sum(price_in_usd)::DECIMAL(20, 2) AS revenue FROM sales GROUP BY ALL)
WINDOW best_first AS (ORDER BY revenue DESC, user_id)
