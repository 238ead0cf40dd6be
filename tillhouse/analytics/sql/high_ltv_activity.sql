WITH positive AS (
    SELECT ltv, count(*) OVER (ORDER BY ltv) AS at_or_below, count(*) OVER () AS size FROM shop_users WHERE ltv > 0
),
visiting AS (SELECT user_id, count(DISTINCT ga_session_id) AS sessions FROM clean GROUP BY ALL)
SELECT user_id, ltv, coalesce(any_value(sessions), 0) AS sessions, count(load_seq) AS purchases,
       coalesce(sum(price_in_usd), 0)::DECIMAL(20, 2) AS revenue, count(DISTINCT s.date::DATE) AS purchase_days,
       (max(s.date)::DATE - min(s.date)::DATE) / nullif(purchase_days - 1, 0) AS avg_days_between
FROM shop_users LEFT JOIN visiting USING (user_id) LEFT JOIN sales s USING (user_id)
WHERE ltv >= (SELECT min(ltv) FROM positive WHERE 10 * at_or_below >= 9 * size) GROUP BY user_id, ltv
