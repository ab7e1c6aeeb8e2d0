SELECT path, len(attachments)::INTEGER AS n,
       array_to_string(list_transform(attachments, lambda x: '<' || coalesce(x.longFilename, 'None') || '>'), ', ') AS attachment_text
FROM messages
