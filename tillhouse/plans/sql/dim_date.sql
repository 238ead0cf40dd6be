SELECT date_id, year(date_id)::INT AS year, month(date_id)::INT AS month, day(date_id)::INT AS day,
       dayname(date_id) AS day_of_week
FROM (SELECT DISTINCT date AS date_id FROM clean WHERE date IS NOT NULL)
