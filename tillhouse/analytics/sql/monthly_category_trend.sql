WITH months AS (
    SELECT category, date_trunc('month', date)::DATE AS month_start, count(*) AS purchases,
           sum(price_in_usd)::DECIMAL(20, 2) AS revenue
    FROM sales WHERE date IS NOT NULL GROUP BY ALL
)
SELECT this.*, coalesce(previous.revenue, 0)::DECIMAL(20, 2) AS previous_revenue,
       this.revenue::DOUBLE / nullif(previous.revenue, 0)::DOUBLE - 1 AS growth
FROM months this
LEFT JOIN months previous
    ON previous.category IS NOT DISTINCT FROM this.category
   AND previous.month_start = this.month_start - INTERVAL 1 MONTH
