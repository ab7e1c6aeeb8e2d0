WITH {{reconcile}}
SELECT path, length FROM orphans
