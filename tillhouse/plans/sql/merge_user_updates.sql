WITH merged AS (
    SELECT user_id, ltv, date FROM (FROM shop_users UNION ALL BY NAME FROM user_updates) WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC NULLS LAST, load_seq DESC) = 1
)
SELECT *, 'unchanged' AS action FROM (FROM merged INTERSECT FROM shop_users)
UNION ALL
SELECT *, if(user_id IN (SELECT user_id FROM shop_users), 'updated', 'inserted')
FROM (FROM merged EXCEPT FROM shop_users)
