WITH checks(check_name, violations) AS (
    SELECT 'events_missing', count(*)
    FROM (SELECT unnest([*COLUMNS(*)]) AS cell FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_events))
    WHERE coalesce(trim(cell, ' '), '') = ''
    UNION ALL
    SELECT 'items_missing', count(*)
    FROM (SELECT unnest([*COLUMNS(*)]) AS cell FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_items))
    WHERE coalesce(trim(cell, ' '), '') = ''
    UNION ALL
    SELECT 'users_missing', count(*)
    FROM (SELECT unnest([*COLUMNS(*)]) AS cell FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_users))
    WHERE cell IS NULL
    UNION ALL
    SELECT 'events_item_key', count(item_id) FROM shop_events ANTI JOIN shop_items USING (item_id)
    UNION ALL
    SELECT 'events_user_key', count(user_id) FROM shop_events ANTI JOIN shop_users USING (user_id)
    UNION ALL
    SELECT 'items_duplicates', count(*) FROM (SELECT item_id FROM shop_items GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'users_duplicates', count(*) FROM (SELECT user_id FROM shop_users GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'events_duplicates', count(*)
    FROM (SELECT * EXCLUDE (load_seq) FROM located GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'events_duplicates_after', count(*)
    FROM (SELECT * EXCLUDE (load_seq) FROM clean GROUP BY ALL HAVING count(*) > 1)
)
SELECT *, violations = 0 AS passed FROM checks
