WITH {{pairs}}
SELECT d.slot, count(*) AS dispatched, count(p.done_at) AS done,
       count(*) FILTER (WHERE p.done_at IS NULL) AS timed_out,
       (coalesce(sum(epoch_us(p.done_at) - epoch_us(p.t0)), 0) / 1000000.0)::DOUBLE AS done_busy_s,
       min(p.t0) AS first_t0, max(p.t0) AS last_t0
FROM pairs p JOIN dispatches d ON d.dispatch_id = p.dispatch_id
GROUP BY d.slot
