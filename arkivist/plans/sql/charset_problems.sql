SELECT path, 'non_ascii' AS kind,
       array_to_string(list_transform(string_split(path, ''), lambda c:
         CASE WHEN unicode(c) < 128 THEN c
              WHEN unicode(c) < 256 THEN printf('\x%02x', unicode(c))
              WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
              ELSE printf('\U%08x', unicode(c)) END), '') AS ascii_form
FROM doc_listing
WHERE regexp_matches(path, '[^\x00-\x7F]')
