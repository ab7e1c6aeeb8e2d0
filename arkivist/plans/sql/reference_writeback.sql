WITH {{facts}},
last_conv AS (
  SELECT path, arg_max(new_path, pos) AS new_path, arg_max(no_output, pos) AS no_output
  FROM facts WHERE outcome = 'converted' AND action IN ('libreoffice', 'email') GROUP BY path
)
SELECT r.row_seq, r.c1, r.c26, r.c27, r.c28, r.c29,
       CASE WHEN l.path IS NULL THEN NULL
            WHEN lc.path IS NOT NULL THEN CASE WHEN lc.no_output THEN NULL ELSE lc.new_path END
            ELSE d.path END AS ref
FROM doc d JOIN archive_rows r ON r.row_seq = d.row_seq
LEFT JOIN doc_listing l ON l.path = d.path
LEFT JOIN last_conv lc ON lc.path = d.path
