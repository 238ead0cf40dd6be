WITH seen AS (
    SELECT DISTINCT user_id, date::DATE AS day, min(date::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM located WHERE user_id IS NOT NULL AND date IS NOT NULL
),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_day FROM seen)
SELECT event_day, count(DISTINCT user_id) FILTER (day = event_day) AS users_1d,
       count(DISTINCT user_id) FILTER (day >= event_day - 6) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_day = event_day) AS new_users
FROM calendar LEFT JOIN seen ON day BETWEEN event_day - 27 AND event_day GROUP BY event_day
