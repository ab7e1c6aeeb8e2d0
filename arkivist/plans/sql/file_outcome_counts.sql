WITH {{facts}}
SELECT path, count(DISTINCT row_seq) AS n_rows, count(DISTINCT pos) AS n_matches,
       CASE WHEN bool_or(outcome = 'converted') THEN 'converted'
            WHEN bool_or(timed_out) THEN 'timed_out' ELSE 'unconverted' END AS file_outcome
FROM outcomes GROUP BY path
