WITH {{reconcile}}
SELECT row_seq, path, first_seq, rank FROM (
  SELECT row_seq, path, min(row_seq) OVER (PARTITION BY path) AS first_seq,
         row_number() OVER (PARTITION BY path ORDER BY row_seq) AS rank
  FROM present
) WHERE rank >= 2
