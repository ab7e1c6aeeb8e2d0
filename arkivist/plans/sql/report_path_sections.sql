WITH {{facts}},
firsts AS (SELECT path, min(row_seq) AS first_seq FROM doc GROUP BY path)
SELECT 'missing' AS section, row_seq AS seq, path, 'Filreferanser som manglet filer:' AS header FROM missing
UNION ALL
SELECT 'orphan', NULL, path, 'Filer som manglet referanse fra databasen:' FROM orphans
UNION ALL
SELECT 'timedout', f.first_seq, t.path, 'Filer som timet ut i konverteringsprosessen:'
FROM (SELECT DISTINCT path FROM outcomes WHERE timed_out) t JOIN firsts f ON f.path = t.path
