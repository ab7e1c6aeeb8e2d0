WITH {{facts}},
c AS (
  SELECT 1 AS line_no, 'converted' AS counter, count(*) FILTER (WHERE outcome = 'converted') AS n FROM outcomes
  UNION ALL SELECT 2, 'unconverted', count(*) FILTER (WHERE outcome = 'unconverted') FROM outcomes
  UNION ALL SELECT 3, 'new unconverted', count(DISTINCT code) FILTER (WHERE is_new) FROM outcomes
  UNION ALL SELECT 4, 'timedout', count(*) FILTER (WHERE timed_out) FROM outcomes
  UNION ALL SELECT 5, 'filecheck', count(*) FROM orphans
)
SELECT line_no::INTEGER AS line_no, counter || ': ' || n::VARCHAR AS line FROM c
