WITH {{routed}}
SELECT filename AS src,
       'out/' || CASE WHEN contains(filename, '/') THEN regexp_extract(filename, '^(.*)/', 1) || '/' ELSE '' END
       || regexp_extract(filename, '([^/]*)$', 1) AS target,
       EXISTS (SELECT 1 FROM doc_listing l WHERE l.path = filename) AS source_exists
FROM (SELECT DISTINCT filename FROM routed WHERE action = 'skip')
