SELECT origin, load_seq, user_id, item_id, ga_session_id, country, device, s.date AS date_id, price_in_usd, ltv
FROM sales_with_feed s LEFT JOIN shop_users USING (user_id)
