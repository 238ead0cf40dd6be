WITH members AS (
    SELECT user_id, date_trunc('week', date)::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM shop_users WHERE date IS NOT NULL
)
SELECT cohort_week, ((e.date::DATE - cohort_week) // 7)::INT AS week_number, cohort_users,
       count(DISTINCT e.user_id) AS active_users, count(DISTINCT s.user_id) AS buyers,
       coalesce(sum(price_in_usd), 0)::DECIMAL(20, 2) AS revenue, active_users / cohort_users AS retention
FROM members JOIN clean e USING (user_id) LEFT JOIN sales s ON s.load_seq = e.load_seq
WHERE e.date >= cohort_week GROUP BY cohort_week, week_number, cohort_users
