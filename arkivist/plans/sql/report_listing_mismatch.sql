WITH rep AS (SELECT DISTINCT filename AS path, filesize AS report_size FROM ident_reports WHERE pass = 'input')
SELECT 'not_listed' AS kind, r.path, r.report_size, NULL::BIGINT AS listed_size
FROM rep r WHERE NOT EXISTS (SELECT 1 FROM doc_listing l WHERE l.path = r.path)
UNION ALL
SELECT 'not_identified', l.path, NULL::BIGINT, l.length
FROM doc_listing l WHERE NOT regexp_matches(l.path, '(^|/)\.') AND NOT EXISTS (SELECT 1 FROM rep r WHERE r.path = l.path)
UNION ALL
SELECT 'size', r.path, r.report_size, l.length FROM rep r JOIN doc_listing l ON l.path = r.path
WHERE r.report_size <> l.length
