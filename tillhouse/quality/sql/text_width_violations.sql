WITH cells(table_name, row_id, column_name, chars, max_chars) AS (
    SELECT 'items', item_id, field, length(cell)::INT, 100
    FROM (UNPIVOT shop_items ON name, category, brand INTO NAME field VALUE cell)
    UNION ALL
    SELECT 'events', load_seq, field, length(cell)::INT, 50
    FROM (UNPIVOT shop_events ON country, device INTO NAME field VALUE cell) WHERE type = 'purchase'
)
SELECT * FROM cells WHERE chars > max_chars
