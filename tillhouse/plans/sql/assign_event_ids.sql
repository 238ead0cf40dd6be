SELECT origin, load_seq, row_number() OVER (ORDER BY origin = 'feed', load_seq) AS event_id
FROM (
    SELECT 'history' AS origin, load_seq FROM located
    UNION ALL
    SELECT 'feed', load_seq FROM inserts WHERE trim(country, ' ') <> ''
)
