WITH steps AS (SELECT * FROM clean WHERE user_id IS NOT NULL AND ga_session_id IS NOT NULL AND date IS NOT NULL),
checkouts AS (
    SELECT *, type = 'begin_checkout' AND bool_or(type = 'add_to_cart') OVER so_far AS is_checkout FROM steps
    WINDOW so_far AS (PARTITION BY user_id, ga_session_id ORDER BY date)
),
purchases AS (
    SELECT *, type = 'purchase' AND bool_or(is_checkout) OVER until_now AS is_purchase FROM checkouts
    WINDOW until_now AS (PARTITION BY user_id, ga_session_id ORDER BY date)
),
reached AS (
    SELECT first(country ORDER BY date, load_seq) AS country, first(device ORDER BY date, load_seq) AS device,
           bool_or(type = 'add_to_cart') AS cart, bool_or(is_checkout) AS checkout, bool_or(is_purchase) AS purchase
    FROM purchases GROUP BY user_id, ga_session_id
)
SELECT country, device, count(*) AS sessions, count(*) FILTER (cart) AS carted,
       count(*) FILTER (checkout) AS checked_out,
       count(*) FILTER (purchase) AS purchased, purchased / nullif(carted, 0) AS conversion
FROM reached GROUP BY country, device
