-- With whole-number division, the percentage is rounded half up without passing through a double.
SELECT idle AS users_without_events, everyone AS total_users,
       (((2000000 * idle + everyone) // nullif(2 * everyone, 0)) * 0.0001)::DECIMAL(7, 4) AS proportion_without_events
FROM (
    SELECT (SELECT count(*) FROM shop_users ANTI JOIN clean USING (user_id)) AS idle,
           count(*) AS everyone FROM shop_users
)
