SELECT row_seq, raw_path, regexp_replace(regexp_replace(raw_path, '/+', '/', 'g'), '^/', '') AS path
FROM (
  SELECT row_seq,
         coalesce(c26, '') || '/' || coalesce(c27, '') || coalesce(c28, '') ||
         CASE WHEN coalesce(length(c29), 0) > 0 THEN '.' || c29 ELSE '.' END AS raw_path
  FROM archive_rows
)
