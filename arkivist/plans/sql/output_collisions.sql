WITH {{routed}},
claims AS (
  SELECT DISTINCT filename AS src,
    (CASE WHEN contains(filename, '/') THEN regexp_extract(filename, '^(.*)/', 1) || '/' ELSE '' END)
    || regexp_replace(regexp_extract(filename, '([^/]*)$', 1), '^(.+)\.[^.]*$', '\1')
    || CASE WHEN action = 'libreoffice' THEN '.pdf' ELSE '.txt' END AS target
  FROM routed WHERE action IN ('libreoffice', 'email')
)
SELECT target, n_sources, "exists" FROM (
  SELECT target, count(*) AS n_sources, EXISTS (SELECT 1 FROM doc_listing l WHERE l.path = target) AS "exists"
  FROM claims GROUP BY target
) WHERE n_sources >= 2 OR "exists"
