WITH {{facts}},
last_conv AS (
  SELECT path, arg_max(struct_pack(n := new_path, m := no_output), struct_pack(p := pos, c := code)) AS last
  FROM facts WHERE outcome = 'converted' GROUP BY path
),
refs AS (
  SELECT p.path, CASE WHEN lc.path IS NULL THEN p.path WHEN NOT lc.last.m THEN lc.last.n END AS file_reference
  FROM present p LEFT JOIN last_conv lc ON lc.path = p.path
),
made AS (
  SELECT f.new_path AS path, min(o.filesize) AS out_size
  FROM facts f JOIN ident_reports o ON o.pass = 'output' AND o.filename = f.new_path
  WHERE f.outcome = 'converted' GROUP BY f.new_path
),
named AS (SELECT file_reference AS path, count(*) AS n_rows FROM refs GROUP BY file_reference)
SELECT s.path, s.origin, s.length, coalesce(n.n_rows, 0) AS n_rows
FROM (
  SELECT coalesce(m.path, l.path) AS path, CASE WHEN m.path IS NULL THEN l.length ELSE m.out_size END AS length,
         CASE WHEN m.path IS NULL THEN 'original' WHEN l.path IS NULL THEN 'converted' ELSE 'overwritten' END AS origin
  FROM doc_listing l FULL JOIN made m ON m.path = l.path
  WHERE m.path IS NOT NULL OR NOT EXISTS (
    SELECT 1 FROM refs r WHERE r.path = l.path AND r.file_reference <> r.path)
) s LEFT JOIN named n ON n.path = s.path
