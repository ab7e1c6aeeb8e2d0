WITH {{facts}},
last_conv AS (
  SELECT path, arg_max(new_path, pos) AS new_path, arg_max(no_output, pos) AS no_output
  FROM facts WHERE outcome = 'converted' AND action IN ('libreoffice', 'email') GROUP BY path
),
refs AS (
  SELECT DISTINCT CASE WHEN lc.path IS NOT NULL THEN CASE WHEN lc.no_output THEN NULL ELSE lc.new_path END
                       ELSE p.path END AS file_reference
  FROM present_paths p LEFT JOIN last_conv lc ON lc.path = p.path
),
outs AS (
  SELECT filename, arg_min(filesize, struct_pack(c := code, s := filesize)) AS out_size, min(code) AS out_code
  FROM (SELECT DISTINCT filename, filesize, matches[1].id AS code FROM ident_reports WHERE pass = 'output')
  GROUP BY filename
)
SELECT o.filename AS path, o.out_code, o.out_size,
       CASE WHEN EXISTS (SELECT 1 FROM facts f WHERE f.new_path = o.filename) THEN 'superseded' ELSE 'unknown' END
         AS reason
FROM outs o
WHERE NOT EXISTS (SELECT 1 FROM refs r WHERE r.file_reference = o.filename)
