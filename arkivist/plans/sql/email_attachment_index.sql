SELECT path, pos::INTEGER AS pos, attachments[pos].longFilename AS name,
       nullif(lower(regexp_extract(attachments[pos].longFilename, '\.([^./]+)$', 1)), '') AS suffix
FROM (SELECT path, attachments, generate_subscripts(attachments, 1) AS pos FROM messages)
