WITH days AS (
    SELECT received_at::DATE AS load_day, count(*) AS day_rows,
           count(*) - count(nullif(trim(COLUMNS(* EXCLUDE (load_seq, received_at))::VARCHAR, ' '), ''))
    FROM inserts GROUP BY load_day
)
SELECT load_day, name AS column_name, value AS missing_count, day_rows, value / day_rows AS missing_share
FROM (UNPIVOT days ON COLUMNS(* EXCLUDE (load_day, day_rows))) WHERE value > 0
