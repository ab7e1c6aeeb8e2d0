WITH {{msg_iso}}
SELECT m.path,
       (CASE WHEN contains(m.path, '/') THEN regexp_extract(m.path, '^(.*)/', 1) || '/' ELSE '' END)
       || regexp_replace(regexp_extract(m.path, '([^/]*)$', 1), '^(.+)\.[^.]*$', '\1') || '.txt' AS txt_path,
       CASE WHEN i.iso IS NOT NULL THEN
         repeat('=', 78) || chr(10)
         || 'Sendt:' || chr(9) || chr(9) || coalesce(m.date, 'None') || ' (' || i.iso || ')' || chr(10)
         || 'Avsender:' || chr(9) || coalesce(m.sender, 'None') || chr(10)
         || 'Mottaker(e):' || chr(9) || array_to_string(list_transform(m.recipients, lambda x: coalesce(x.name, 'None') || ' <' || coalesce(x.email, 'None') || '>'), ', ') || chr(10)
         || 'Vedlegg:' || chr(9) || array_to_string(list_transform(m.attachments, lambda x: '<' || coalesce(x.longFilename, 'None') || '>'), ', ') || chr(10)
         || 'Emne:' || chr(9) || coalesce(m.subject, 'None') || chr(10)
         || repeat('=', 78) || chr(10) || coalesce(m.body, 'None')
       END AS text,
       i.iso IS NOT NULL AS rendered
FROM messages m JOIN msg_iso i ON i.path = m.path
