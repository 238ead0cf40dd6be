WITH instants AS (
    SELECT * FROM clean SEMI JOIN shop_users USING (user_id) WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY load_seq DESC) = 1
),
changes AS (
    SELECT * FROM instants WINDOW w AS (PARTITION BY user_id ORDER BY date)
    QUALIFY country IS DISTINCT FROM lag(country) OVER w OR device IS DISTINCT FROM lag(device) OVER w
)
SELECT user_id, row_number() OVER v AS version, country, device, date AS valid_from, lead(date) OVER v AS valid_to
FROM changes WINDOW v AS (PARTITION BY user_id ORDER BY date)
