SELECT (row_number() OVER (
           ORDER BY count(*) DESC, sum(price_in_usd) DESC, category NULLS LAST, name NULLS LAST, brand NULLS LAST
       ))::INT AS place,
       category, name, brand, count(*) AS purchase_count, sum(price_in_usd)::DECIMAL(20, 2) AS total_revenue
FROM sales WHERE ga_session_id IS NOT NULL GROUP BY category, name, brand QUALIFY place <= 3
