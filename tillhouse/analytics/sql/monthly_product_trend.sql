WITH months AS (
    SELECT category, name, brand, date_trunc('month', date)::DATE AS month_start, count(*) AS purchases,
           sum(price_in_usd)::DECIMAL(20, 2) AS revenue
    FROM sales WHERE date IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, if(lag(month_start) OVER product = month_start - INTERVAL 1 MONTH, lag(revenue) OVER product, 0)
              AS previous_revenue
    FROM months WINDOW product AS (PARTITION BY category, name, brand ORDER BY month_start)
)
SELECT *, revenue / nullif(previous_revenue, 0) - 1 AS growth FROM compared
