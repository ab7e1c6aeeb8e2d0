SELECT path, split_part(path, '/', 1) AS folder FROM doc_listing WHERE contains(path, '/')
