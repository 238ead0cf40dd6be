SELECT received_at::DATE AS load_day,
       quantile_disc(delay, 0.5) AS p50_seconds, quantile_disc(delay, 0.9) AS p90_seconds,
       quantile_disc(delay, 0.99) AS p99_seconds, max(delay) AS max_seconds
FROM (SELECT received_at, date_sub('second', date, received_at) AS delay FROM inserts WHERE date IS NOT NULL)
GROUP BY load_day
