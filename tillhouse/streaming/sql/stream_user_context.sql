SELECT user_id, country, device, e.date AS last_event_at FROM shop_users LEFT JOIN clean_with_feed e USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY e.date DESC NULLS LAST, origin = 'history', load_seq DESC) = 1
