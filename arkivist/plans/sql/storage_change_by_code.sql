WITH {{facts}},
outs AS (
  SELECT filename, arg_min(filesize, struct_pack(c := code, s := filesize)) AS out_size
  FROM (SELECT DISTINCT filename, filesize, matches[1].id AS code FROM ident_reports WHERE pass = 'output')
  GROUP BY filename
),
done AS (SELECT DISTINCT path, code, new_path FROM facts WHERE outcome = 'converted' AND NOT no_output)
SELECT d.code, count(*) AS files, coalesce(sum(l.length), 0)::BIGINT AS in_bytes, coalesce(sum(o.out_size), 0)::BIGINT AS out_bytes
FROM done d LEFT JOIN doc_listing l ON l.path = d.path LEFT JOIN outs o ON o.filename = d.new_path
GROUP BY d.code
