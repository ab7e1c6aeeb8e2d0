WITH {{reconcile}}
SELECT m.row_seq, m.path, l.path AS listed_path
FROM missing m JOIN doc_listing l ON nfc_normalize(m.path) = nfc_normalize(l.path) AND m.path <> l.path
