SELECT path, length, mtime FROM doc_listing WHERE NOT regexp_matches(path, '(^|/)\.')
