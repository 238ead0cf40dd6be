SELECT load_seq AS fact_id, load_seq, user_id, item_id, price_in_usd, brand, category, device, country, ltv,
       ga_session_id, date_id, month(date_id)::INT AS month, day(date_id)::INT AS day, dayname(date_id) AS day_of_week
FROM (SELECT * RENAME (date AS date_id) FROM sales)
LEFT JOIN shop_users USING (user_id)
