WITH sources AS (
    SELECT * FROM located WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY load_seq DESC) = 1
)
SELECT e.load_seq, e.user_id, e.date, s.country AS proposed_country, s.load_seq AS source_load_seq,
       date_sub('second', s.date, e.date) AS age_seconds
FROM (FROM shop_events ANTI JOIN located USING (load_seq)) e
ASOF LEFT JOIN sources s ON s.user_id = e.user_id AND s.date <= e.date
