SELECT path, dir, stem,
       CASE WHEN dir = '' THEN stem || '.pdf' ELSE dir || '/' || stem || '.pdf' END AS pdf_name,
       CASE WHEN dir = '' THEN stem || '.txt' ELSE dir || '/' || stem || '.txt' END AS txt_name
FROM (
  SELECT path, CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS dir,
         regexp_replace(regexp_extract(path, '([^/]*)$', 1), '^(.+)\.[^.]*$', '\1') AS stem
  FROM doc_listing
)
