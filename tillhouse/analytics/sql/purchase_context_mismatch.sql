SELECT user_id, p.country AS profile_country, p.device AS profile_device, count(*) AS purchases,
       count(*) FILTER (s.country IS DISTINCT FROM p.country) AS other_country,
       count(*) FILTER (s.device IS DISTINCT FROM p.device) AS other_device,
       (sum(price_in_usd) FILTER ((s.country, s.device) IS DISTINCT FROM (p.country, p.device)))::DECIMAL(20, 2)
           AS mismatched_revenue
FROM sales s JOIN profiles p USING (user_id) GROUP BY ALL HAVING other_country + other_device > 0
