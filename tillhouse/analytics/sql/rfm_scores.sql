WITH buyers AS (
    SELECT user_id, ((SELECT max(date) FROM sales)::DATE - max(date)::DATE)::INT AS recency_days,
           count(DISTINCT date::DATE) AS frequency, sum(price_in_usd)::DECIMAL(20, 2) AS monetary
    FROM sales WHERE date IS NOT NULL GROUP BY user_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
