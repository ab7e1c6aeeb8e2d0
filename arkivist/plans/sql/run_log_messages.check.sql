WITH {{facts}},
last_conv AS (
  SELECT path, arg_max(new_path, pos) AS new_path, arg_max(no_output, pos) AS no_output
  FROM facts WHERE outcome = 'converted' AND action IN ('libreoffice', 'email') GROUP BY path
),
per_file AS (
  SELECT path, count(*) AS k, list(code ORDER BY pos, code NULLS FIRST) AS codes FROM facts GROUP BY path
),
outs AS (
  SELECT filename, arg_min(codes, struct_pack(c := code, s := filesize, l := codes)) AS out_codes
  FROM (SELECT DISTINCT filename, filesize, matches[1].id AS code, list_transform(matches, lambda m: m.id) AS codes
        FROM ident_reports WHERE pass = 'output')
  GROUP BY filename
),
rows AS (
  SELECT d.row_seq, d.path, l.path IS NOT NULL AS present,
         CASE WHEN l.path IS NULL THEN NULL
              WHEN lc.path IS NOT NULL THEN CASE WHEN lc.no_output THEN NULL ELSE lc.new_path END
              ELSE d.path END AS file_reference,
         (l.path IS NOT NULL AND lc.path IS NOT NULL AND NOT lc.no_output) AS ref_converted,
         coalesce(pf.k, 0) AS k, coalesce(pf.codes, []) AS codes
  FROM doc d LEFT JOIN doc_listing l ON l.path = d.path
  LEFT JOIN last_conv lc ON lc.path = d.path
  LEFT JOIN per_file pf ON pf.path = d.path
),
counted AS (
  SELECT r.*, sum(r.k) OVER (ORDER BY r.row_seq) AS n,
         '[' || array_to_string(list_transform(r.codes, lambda x: CASE WHEN x IS NULL THEN 'None' ELSE '''' || x || '''' END), ', ') || ']' AS codes_text,
         '[' || array_to_string(list_transform(coalesce(o.out_codes, []), lambda x: CASE WHEN x IS NULL THEN 'None' ELSE '''' || x || '''' END), ', ') || ']' AS out_text
  FROM rows r LEFT JOIN outs o ON o.filename = r.file_reference
)
SELECT row_seq AS seq, msg FROM (
  SELECT row_seq,
         CASE WHEN NOT present THEN 'Could not find ' || path || ' (missing reference)'
              WHEN file_reference IS NOT NULL THEN
                n::BIGINT::VARCHAR || '/' || (SELECT count(*) FROM doc_listing)::VARCHAR || chr(9) || path || chr(9) || ' ('
                || CASE WHEN ref_converted THEN codes_text || ' to ' || out_text ELSE codes_text END || ')'
         END AS msg
  FROM counted
) WHERE msg IS NOT NULL
