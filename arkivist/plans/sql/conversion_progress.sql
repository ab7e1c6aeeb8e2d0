WITH k AS (
  SELECT DISTINCT CASE WHEN output.pronom IS NOT NULL AND output.filename <> input.filename THEN 'converted'
                       WHEN output.filename = input.filename THEN 'kept' ELSE 'failed' END AS kind,
         input.filename AS f
  FROM conversion_events
)
SELECT kind, count(*) AS done, (SELECT count(*) FROM doc_listing) AS total FROM k GROUP BY kind
