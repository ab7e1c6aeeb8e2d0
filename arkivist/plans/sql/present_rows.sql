WITH {{reconcile}}
SELECT row_seq, path, length FROM present
