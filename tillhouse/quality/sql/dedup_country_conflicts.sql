WITH marked AS (
    SELECT *, first(load_seq) OVER repeats AS kept_load_seq, first(country) OVER repeats AS kept_country FROM located
    WINDOW repeats AS (PARTITION BY user_id, ga_session_id, item_id, type, device, date ORDER BY load_seq)
)
SELECT kept_load_seq, user_id, type, kept_country, count(*) AS row_count, count(DISTINCT country) AS country_count,
       count(*) FILTER (country <> kept_country) AS overruled_rows
FROM marked GROUP BY ALL HAVING country_count > 1
