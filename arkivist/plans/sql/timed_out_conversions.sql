WITH {{facts}}
SELECT t.path, (SELECT min(t0) FROM dispatches d WHERE d.src = t.path) AS dispatched,
       (SELECT max(t1) FROM completions c WHERE c.src = t.path) AS last_t1
FROM (SELECT DISTINCT path FROM outcomes WHERE timed_out) t
