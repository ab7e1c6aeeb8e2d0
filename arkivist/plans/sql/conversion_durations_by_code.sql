WITH {{pairs}}
SELECT code, count(*) AS dispatched, count(done_at) AS done, count(*) - count(done_at) AS timed_out,
       max(epoch_us(done_at) - epoch_us(t0)) / 1000000.0 AS max_s,
       avg(epoch_us(done_at) - epoch_us(t0)) / 1000000.0 AS mean_s
FROM pairs GROUP BY code
