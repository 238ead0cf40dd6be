SELECT s.load_seq, s.user_id, s.item_id, s.date, c.date AS carted_at,
       date_sub('second', c.date, s.date) AS wait_seconds,
       CASE WHEN c.date IS NOT NULL THEN coalesce(c.ga_session_id = s.ga_session_id, false) END AS same_session
FROM sales s
LEFT JOIN (FROM clean WHERE type = 'add_to_cart') c
    ON c.user_id = s.user_id AND c.item_id = s.item_id AND c.date <= s.date
WHERE s.date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.load_seq ORDER BY c.date DESC, c.load_seq DESC) = 1
