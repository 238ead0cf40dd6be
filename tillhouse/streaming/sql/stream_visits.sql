WITH gaps AS (
    SELECT *, date > lag(date) OVER (PARTITION BY user_id ORDER BY date) + INTERVAL 30 MINUTE AS after_pause
    FROM on_time WHERE user_id IS NOT NULL
)
SELECT user_id, min(date) AS started_at, max(date) AS ended_at, count(*) AS event_count,
       count(*) FILTER (type = 'purchase') AS purchase_events
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY date) AS visit FROM gaps)
GROUP BY user_id, visit
