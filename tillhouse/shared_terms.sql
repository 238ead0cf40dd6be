-- The terms in which all jobs are described: located, clean, sales, profiles and the feed's inserts.
WITH located AS (
    SELECT * FROM shop_events WHERE trim(country, ' ') <> ''
),
clean AS (
    SELECT * FROM located
    QUALIFY row_number() OVER (PARTITION BY user_id, ga_session_id, item_id, type, device, date ORDER BY load_seq) = 1
),
sales AS (
    SELECT * FROM clean JOIN shop_items USING (item_id)
    WHERE type = 'purchase' AND user_id IS NOT NULL AND price_in_usd IS NOT NULL
),
profiles AS (
    SELECT u.*, e.country, e.device FROM shop_users u LEFT JOIN clean e USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY u.user_id ORDER BY e.date DESC NULLS LAST, e.load_seq DESC) = 1
),
inserts AS (
    SELECT DISTINCT * FROM new_events
),
on_time AS (
    SELECT * FROM inserts WHERE date BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR
),
clean_with_feed AS (
    SELECT * FROM (
        SELECT 'history' AS origin, * FROM shop_events UNION ALL BY NAME SELECT 'feed' AS origin, * FROM inserts
    )
    WHERE trim(country, ' ') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY user_id, ga_session_id, item_id, type, device, date ORDER BY origin = 'feed', load_seq
    ) = 1
),
sales_and_inserted AS (
    FROM sales UNION ALL BY NAME
    FROM inserts JOIN shop_items USING (item_id)
    WHERE type = 'purchase' AND user_id IS NOT NULL AND price_in_usd IS NOT NULL
),
merged_items AS (
    SELECT * EXCLUDE (load_seq, changed_at) FROM (FROM shop_items UNION ALL BY NAME FROM item_updates)
    WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC NULLS LAST, load_seq DESC) = 1
),
merged_users AS (
    SELECT * EXCLUDE (load_seq, changed_at) FROM (FROM shop_users UNION ALL BY NAME FROM user_updates)
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC NULLS LAST, load_seq DESC) = 1
),
sales_with_feed AS (
    SELECT * FROM clean_with_feed JOIN shop_items USING (item_id)
    WHERE type = 'purchase' AND user_id IS NOT NULL AND price_in_usd IS NOT NULL
)
