SELECT user_id, ga_session_id, min(date) AS started_at, max(date) AS ended_at,
       first(country ORDER BY date, load_seq) AS country, first(device ORDER BY date, load_seq) AS device,
       count(*) AS event_count, count(DISTINCT item_id) AS item_count, count(price_in_usd) AS purchases,
       coalesce(sum(price_in_usd), 0)::DECIMAL(20, 2) AS revenue
FROM clean LEFT JOIN (SELECT load_seq, price_in_usd FROM sales) USING (load_seq)
WHERE user_id IS NOT NULL AND ga_session_id IS NOT NULL AND date IS NOT NULL GROUP BY user_id, ga_session_id
