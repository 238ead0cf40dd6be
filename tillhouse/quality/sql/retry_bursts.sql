WITH gaps AS (
    SELECT *, date > lag(date) OVER (PARTITION BY user_id, ga_session_id, item_id, type, device ORDER BY date)
                     + INTERVAL 5 SECOND AS after_pause
    FROM clean WHERE user_id IS NOT NULL AND date IS NOT NULL
),
runs AS (
    SELECT *, count(*) FILTER (after_pause)
              OVER (PARTITION BY user_id, ga_session_id, item_id, type, device ORDER BY date) AS run
    FROM gaps
)
SELECT user_id, ga_session_id, item_id, type, device, min(date) AS first_time, max(date) AS last_time,
       count(*) AS attempts
FROM runs GROUP BY user_id, ga_session_id, item_id, type, device, run HAVING attempts > 1
