WITH gaps AS (
    SELECT user_id, (day - lag(day) OVER (PARTITION BY user_id ORDER BY day))::INT AS gap_days
    FROM (SELECT DISTINCT user_id, date::DATE AS day FROM sales WHERE date IS NOT NULL)
)
SELECT gap_days, count(*) AS returns, count(DISTINCT user_id) AS buyers,
       sum(count(*)) OVER (ORDER BY gap_days) / sum(count(*)) OVER () AS cumulative_share
FROM gaps WHERE gap_days IS NOT NULL GROUP BY gap_days
