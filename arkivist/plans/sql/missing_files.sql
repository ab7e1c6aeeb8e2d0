WITH {{reconcile}}
SELECT row_seq, path FROM missing
