WITH {{facts}}
SELECT 'converted' AS counter, count(*) FILTER (WHERE outcome = 'converted') AS n FROM outcomes
UNION ALL SELECT 'unconverted', count(*) FILTER (WHERE outcome = 'unconverted') FROM outcomes
UNION ALL SELECT 'new unconverted', count(DISTINCT code) FILTER (WHERE is_new) FROM outcomes
UNION ALL SELECT 'timedout', count(*) FILTER (WHERE timed_out) FROM outcomes
UNION ALL SELECT 'filecheck', count(*) FROM orphans
