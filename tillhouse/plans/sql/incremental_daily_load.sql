WITH feed AS (
    SELECT *, received_at::DATE AS load_day, coalesce(trim(country, ' '), '') = '' AS blank FROM new_events
),
ranked AS (
    SELECT *, NOT blank AND row_number() OVER (
        PARTITION BY blank, user_id, ga_session_id, item_id, type, device, date ORDER BY load_day NULLS FIRST
    ) = 1 AS is_new
    FROM (SELECT * FROM feed UNION ALL BY NAME SELECT *, false AS blank FROM located)
),
marked AS (
    SELECT *, CASE WHEN is_new AND type = 'purchase' AND user_id IS NOT NULL THEN price_in_usd END AS sold_for
    FROM ranked LEFT JOIN shop_items USING (item_id) WHERE load_day IS NOT NULL
)
SELECT load_day, count(*) AS received, count(*) FILTER (blank) AS quarantined,
       count(*) FILTER (NOT blank AND NOT is_new) AS duplicates, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (is_new AND date::DATE < load_day) AS late, count(sold_for) AS new_facts,
       coalesce(sum(sold_for), 0)::DECIMAL(20, 2) AS new_revenue
FROM marked GROUP BY load_day
