SELECT user_id, ga_session_id, first(country ORDER BY received_at, load_seq) AS country, device, type, item_id, date
FROM on_time WHERE trim(country, ' ') <> '' GROUP BY ALL
