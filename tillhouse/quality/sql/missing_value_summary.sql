WITH counts AS (
    SELECT 'events' AS table_name, * FROM (UNPIVOT (
        SELECT count(*) - count(nullif(trim(COLUMNS(* EXCLUDE load_seq)::VARCHAR, ' '), '')) FROM shop_events
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'items', * FROM (UNPIVOT (
        SELECT count(*) - count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), '')) FROM shop_items
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'users', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM shop_users) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value AS missing_count, value > 0 AS has_missing FROM counts
