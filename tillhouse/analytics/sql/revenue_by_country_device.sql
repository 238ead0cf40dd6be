SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS share_of_total,
       revenue / nullif(sum(revenue) OVER (PARTITION BY country), 0) AS share_of_country
FROM (SELECT country, device, count(*) AS purchases, sum(price_in_usd)::DECIMAL(20, 2) AS revenue
      FROM sales GROUP BY ALL)
