WITH {{facts}},
claims AS (SELECT DISTINCT path, new_path AS target FROM facts WHERE action IN ('libreoffice', 'email')),
bad AS (
  SELECT target, count(*) AS n_sources, EXISTS (SELECT 1 FROM doc_listing l WHERE l.path = target) AS "exists"
  FROM claims GROUP BY target
)
SELECT p.row_seq, p.path, c.target, b.n_sources, b."exists"
FROM present p JOIN claims c ON c.path = p.path JOIN bad b ON b.target = c.target
WHERE b.n_sources >= 2 OR b."exists"
