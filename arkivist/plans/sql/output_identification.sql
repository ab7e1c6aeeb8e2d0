WITH {{facts}},
outs AS (
  SELECT filename, arg_min(filesize, struct_pack(c := code, s := filesize)) AS out_size, min(code) AS out_code
  FROM (SELECT DISTINCT filename, filesize, matches[1].id AS code FROM ident_reports WHERE pass = 'output')
  GROUP BY filename
)
SELECT w.new_path, o.filename IS NOT NULL AS "exists", o.out_code, o.out_size
FROM (SELECT DISTINCT new_path FROM facts WHERE outcome = 'converted') w
LEFT JOIN outs o ON o.filename = w.new_path
