WITH per_user AS (
    SELECT ['both', 'country', 'device'][grouping(country, device) + 1] AS grain, country, device,
           count(DISTINCT ga_session_id) AS own
    FROM clean WHERE user_id IS NOT NULL AND ga_session_id IS NOT NULL
    GROUP BY GROUPING SETS ((user_id, country, device), (user_id, country), (user_id, device))
)
SELECT grain, country, device, count(*) AS users, sum(own)::BIGINT AS sessions, avg(own) AS avg_sessions,
       max(own) AS max_sessions
FROM per_user GROUP BY ALL
