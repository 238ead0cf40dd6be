WITH cells AS (
    SELECT column_name, spelling
    FROM (UNPIVOT shop_events ON country, device, type INTO NAME column_name VALUE spelling)
    UNION ALL
    SELECT column_name, spelling FROM (UNPIVOT shop_items ON brand, category INTO NAME column_name VALUE spelling)
),
spellings AS (SELECT *, count(*) AS row_count FROM cells GROUP BY ALL)
SELECT *, (sum(row_count) OVER alike)::BIGINT AS group_rows,
       first(spelling) OVER (alike ORDER BY row_count DESC, spelling) AS preferred
FROM spellings WINDOW alike AS (PARTITION BY column_name, lower(strip_accents(spelling)))
QUALIFY count(*) OVER alike > 1
