SELECT raw.date::DATE AS event_day, count(*) AS raw_rows, count(*) - count(located.load_seq) AS quarantined,
       count(located.load_seq) - count(clean.load_seq) AS duplicates, count(clean.load_seq) AS clean_rows,
       count(*) FILTER (clean.type = 'purchase') AS purchases, count(sales.load_seq) AS facts
FROM shop_events raw
LEFT JOIN located ON located.load_seq = raw.load_seq
LEFT JOIN clean ON clean.load_seq = raw.load_seq
LEFT JOIN sales ON sales.load_seq = raw.load_seq
GROUP BY event_day
