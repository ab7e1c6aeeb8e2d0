WITH {{pairs}}
SELECT p.dispatch_id, p.src, p.dst, p.code,
       CASE WHEN p.done_at IS NOT NULL THEN 'done' ELSE 'timed_out' END AS status,
       EXISTS (SELECT 1 FROM ident_reports i WHERE i.pass = 'output' AND i.filename = p.dst) AS output_found,
       (p.done_at IS NULL AND coalesce(p.after_limit, false)) AS late
FROM pairs p
