WITH valued AS (
    SELECT ltv, coalesce(sum(price_in_usd), 0) AS revenue, count(load_seq) AS purchases
    FROM shop_users LEFT JOIN sales USING (user_id) WHERE ltv IS NOT NULL GROUP BY user_id, ltv
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY population ORDER BY ltv)
               + (count(*) OVER (PARTITION BY population, ltv) - 1) / 2 AS ltv_rank,
           rank() OVER (PARTITION BY population ORDER BY revenue)
               + (count(*) OVER (PARTITION BY population, revenue) - 1) / 2 AS revenue_rank
    FROM (SELECT 'all' AS population, * FROM valued UNION ALL SELECT 'buyers', * FROM valued WHERE purchases > 0)
)
SELECT population, count(ltv) AS users, nullif(corr(ltv, revenue), 'NaN') AS pearson,
       nullif(corr(ltv_rank, revenue_rank), 'NaN') AS spearman
FROM unnest(['all', 'buyers']) populations(population) LEFT JOIN ranked USING (population) GROUP BY population
