WITH {{reconcile}},
vis AS (
  SELECT l.path, l.length, CASE WHEN contains(l.path, '/') THEN split_part(l.path, '/', 1) ELSE '' END AS folder,
         EXISTS (SELECT 1 FROM doc d WHERE d.path = l.path) AS referenced
  FROM doc_listing l WHERE NOT regexp_matches(l.path, '(^|/)\.')
)
SELECT folder, count(*) AS files, coalesce(sum(length), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE referenced) AS referenced,
       count(*) FILTER (WHERE NOT referenced) AS orphans,
       coalesce(sum(length) FILTER (WHERE NOT referenced), 0)::BIGINT AS orphan_bytes
FROM vis GROUP BY folder
