WITH {{facts}}
SELECT code, arg_min(path, row_seq * 1000000 + pos) AS first_file, count(*) AS n_matches,
       count(DISTINCT path) AS n_files, 1::BIGINT AS report_count
FROM outcomes WHERE is_new GROUP BY code
