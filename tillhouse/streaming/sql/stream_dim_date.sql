SELECT date_id, year(date_id)::INT AS year, month(date_id)::INT AS month, day(date_id)::INT AS day,
       dayname(date_id) AS day_of_week, bool_and(from_feed) AS added
FROM (SELECT date, false FROM located UNION ALL SELECT date, true FROM new_events) times(date_id, from_feed)
WHERE date_id IS NOT NULL GROUP BY date_id
