WITH one_week AS (
    SELECT dayname(start) AS day_of_week, hour(start)::INT AS hour_of_day
    FROM range(TIMESTAMP '2001-01-01', TIMESTAMP '2001-01-08', INTERVAL 1 HOUR) hours(start)
)
SELECT day_of_week, hour_of_day, count(load_seq) AS purchases, count(DISTINCT user_id) AS buyers,
       coalesce(sum(price_in_usd), 0)::DECIMAL(20, 2) AS revenue
FROM one_week LEFT JOIN sales ON dayname(date) = day_of_week AND hour(date) = hour_of_day GROUP BY ALL
