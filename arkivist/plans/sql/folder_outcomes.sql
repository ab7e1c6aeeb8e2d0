WITH {{facts}},
per_file AS (
  SELECT path, CASE WHEN bool_or(outcome = 'converted') THEN 'converted'
                    WHEN bool_or(timed_out) THEN 'timed_out' ELSE 'unconverted' END AS file_outcome
  FROM facts GROUP BY path
),
files AS (SELECT path, count(*) AS n_rows FROM present GROUP BY path)
SELECT CASE WHEN contains(f.path, '/') THEN split_part(f.path, '/', 1) ELSE '' END AS folder,
       count(*) AS files, sum(f.n_rows)::BIGINT AS n_rows,
       count(*) FILTER (WHERE o.file_outcome = 'converted') AS converted,
       count(*) FILTER (WHERE o.file_outcome = 'timed_out') AS timed_out,
       count(*) FILTER (WHERE o.file_outcome = 'unconverted') AS unconverted,
       count(*) FILTER (WHERE o.file_outcome IS NULL) AS unidentified
FROM files f LEFT JOIN per_file o ON o.path = f.path
GROUP BY 1
