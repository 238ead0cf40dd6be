WITH marked AS (
    SELECT *, avg(price_in_usd) OVER buyer AS buyer_mean, load_seq = min(load_seq) OVER buyer AS is_first FROM sales
    WINDOW buyer AS (PARTITION BY country, device, user_id)
)
SELECT country, device, count(*) AS purchases, count(DISTINCT user_id) AS buyers, avg(price_in_usd) AS avg_value,
       var_samp(price_in_usd) AS value_variance, var_samp(buyer_mean) FILTER (is_first) AS buyer_avg_variance
FROM marked GROUP BY country, device
