WITH {{facts}},
last_conv AS (
  SELECT path, arg_max(new_path, pos) AS new_path, arg_max(no_output, pos) AS no_output
  FROM facts WHERE outcome = 'converted' AND action IN ('libreoffice', 'email') GROUP BY path
)
SELECT m.path, c.new_path AS new_reference, (SELECT count(*) FROM doc d WHERE d.path = m.path) AS n_rows,
       list_transform(m.attachments, lambda a: a.longFilename) AS attachments
FROM messages m JOIN last_conv c ON c.path = m.path
WHERE NOT c.no_output AND c.new_path <> m.path AND len(m.attachments) > 0
