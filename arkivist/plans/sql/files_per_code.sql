WITH {{routed}},
scoped AS (SELECT r.* FROM routed r WHERE EXISTS (SELECT 1 FROM doc_listing l WHERE l.path = r.filename AND contains(l.path, '/')))
SELECT code, min(action) AS action, count(DISTINCT filename) AS n_files, sum(filesize)::BIGINT AS bytes
FROM (SELECT DISTINCT code, action, filename, filesize FROM scoped) GROUP BY code
UNION ALL
SELECT NULL, NULL, count(*), sum(filesize)::BIGINT FROM scoped
