SELECT path, len(recipients)::INTEGER AS n,
       array_to_string(list_transform(recipients, lambda x: coalesce(x.name, 'None') || ' <' || coalesce(x.email, 'None') || '>'), ', ') AS recipient_text
FROM messages
