SELECT * EXCLUDE (load_seq), count(*) AS duplicate_count FROM located GROUP BY ALL HAVING duplicate_count > 1
