WITH {{reconcile}},
md AS (SELECT path, CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS dir FROM missing),
ld AS (SELECT CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/', 1) ELSE '' END AS dir, count(*) AS listed
       FROM doc_listing GROUP BY 1)
SELECT md.dir, count(*) AS missing_rows, count(DISTINCT md.path) AS missing_paths, coalesce(max(ld.listed), 0) AS listed
FROM md LEFT JOIN ld ON ld.dir = md.dir GROUP BY md.dir
