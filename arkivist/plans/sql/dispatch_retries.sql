WITH {{pairs}},
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY src ORDER BY t0, dispatch_id) AS attempt,
         count(*) OVER (PARTITION BY src) AS n_attempts
  FROM pairs p
)
SELECT r.src, r.n_attempts, r.attempt, r.dispatch_id, r.t0,
       CASE WHEN r.done_at IS NOT NULL THEN 'done' ELSE 'timed_out' END AS status, r.done_at,
       CASE WHEN q.dispatch_id IS NULL THEN NULL WHEN q.done_at IS NOT NULL THEN 'done' ELSE 'timed_out' END
         AS prev_status,
       (epoch_us(r.t0) - epoch_us(q.t0)) / 1000000.0 AS gap_s
FROM ranked r LEFT JOIN ranked q ON q.src = r.src AND q.attempt = r.attempt - 1
WHERE r.n_attempts >= 2
