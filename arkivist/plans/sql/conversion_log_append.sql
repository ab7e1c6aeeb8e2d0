WITH {{pairs}}
SELECT dispatch_id, src AS old, dst AS new, 'libreoffice' AS process,
       strftime(timezone('Europe/Oslo', done_at), '%Y-%m-%d %H:%M:%S') AS ts
FROM pairs WHERE done_at IS NOT NULL
