SELECT country, count(*) AS users, count(ltv) AS users_with_ltv, sum(ltv)::DECIMAL(20, 2) AS total_ltv,
       avg(ltv) AS avg_ltv, quantile_cont(ltv::DOUBLE, 0.25) AS p25, quantile_cont(ltv::DOUBLE, 0.5) AS median_ltv,
       quantile_cont(ltv::DOUBLE, 0.75) AS p75
FROM profiles GROUP BY country
