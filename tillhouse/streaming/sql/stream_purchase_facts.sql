SELECT load_seq, user_id, item_id, price_in_usd, brand, category, device, country, ltv, ga_session_id, date_id,
       month(date_id)::INT AS month, day(date_id)::INT AS day, dayname(date_id) AS day_of_week,
       received_at::DATE AS loaded_on
FROM (SELECT * RENAME (date AS date_id) FROM inserts)
JOIN shop_items USING (item_id) LEFT JOIN shop_users USING (user_id)
WHERE type = 'purchase' AND user_id IS NOT NULL AND price_in_usd IS NOT NULL
