WITH {{pairs}}
SELECT dispatch_id, src, t0, done_at, CASE WHEN done_at IS NOT NULL THEN 'done' ELSE 'timed_out' END AS status
FROM pairs
