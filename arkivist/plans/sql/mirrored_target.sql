WITH {{routed}}

SELECT r.filename, r.pos, r.action,
       'out/' || CASE WHEN dir = '' THEN '' ELSE dir || '/' END ||
       CASE WHEN r.action = 'libreoffice' THEN stem || '.pdf' WHEN r.action = 'email' THEN stem || '.txt' ELSE base END AS target
FROM (
  SELECT *, CASE WHEN contains(filename, '/') THEN regexp_extract(filename, '^(.*)/', 1) ELSE '' END AS dir,
         regexp_extract(filename, '([^/]*)$', 1) AS base,
         regexp_replace(regexp_extract(filename, '([^/]*)$', 1), '^(.+)\.[^.]*$', '\1') AS stem
  FROM routed
) r
WHERE EXISTS (SELECT 1 FROM doc_listing l WHERE l.path = r.filename)
