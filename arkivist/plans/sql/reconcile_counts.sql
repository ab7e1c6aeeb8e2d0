WITH {{reconcile}}
SELECT (SELECT count(*) FROM doc_listing) AS total_files,
       (SELECT count(*) FROM doc) AS "rows",
       (SELECT count(*) FROM present) AS present,
       (SELECT count(*) FROM missing) AS missing,
       (SELECT count(DISTINCT path) FROM missing) AS distinct_missing,
       (SELECT count(*) FROM orphans) AS orphans,
       (SELECT count(DISTINCT path) FROM present) AS referenced_files
