WITH sold AS (SELECT category, count(*) AS purchases, avg(price_in_usd) AS avg_sold_price FROM sales GROUP BY ALL),
listed AS (
    SELECT category, avg(price_in_usd) AS avg_list_price, count(price_in_usd) AS listed_items
    FROM shop_items GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY purchases DESC, sold.category NULLS LAST))::INT AS place, sold.*, avg_list_price,
       listed_items
FROM sold JOIN listed ON sold.category IS NOT DISTINCT FROM listed.category QUALIFY place <= 3
