WITH {{facts}},
last_conv AS (
  SELECT path, arg_max(new_path, pos) AS new_path, arg_max(no_output, pos) AS no_output
  FROM facts WHERE outcome = 'converted' AND action IN ('libreoffice', 'email') GROUP BY path
),
firsts AS (SELECT path, min(row_seq) AS first_seq FROM doc GROUP BY path)
SELECT d.row_seq, d.path, l.path IS NOT NULL AS present,
       CASE WHEN l.path IS NULL THEN NULL
            WHEN lc.path IS NOT NULL THEN CASE WHEN lc.no_output THEN NULL ELSE lc.new_path END
            ELSE d.path END AS file_reference,
       (l.path IS NOT NULL AND lc.path IS NOT NULL AND d.row_seq > fs.first_seq) AS dup_ref,
       'c' || ((SELECT n_columns FROM doc_table) + 1)::VARCHAR AS new_column
FROM doc d LEFT JOIN doc_listing l ON l.path = d.path
LEFT JOIN last_conv lc ON lc.path = d.path
LEFT JOIN firsts fs ON fs.path = d.path
