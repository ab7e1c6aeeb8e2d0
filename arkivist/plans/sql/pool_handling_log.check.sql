WITH {{routed}}, {{msg_iso}}, {{pairs}},
readable AS (SELECT path FROM msg_iso WHERE iso IS NOT NULL)
SELECT filename AS old,
       CASE WHEN action = 'email' AND m.path IS NOT NULL THEN regexp_replace(filename, '([^/])\.[^./]*$', '\1') || '.txt'
            ELSE filename END AS new,
       CASE WHEN action = 'email' AND m.path IS NOT NULL THEN 'converted' ELSE 'unconverted' END AS process
FROM routed LEFT JOIN readable m ON m.path = filename
WHERE contains(filename, '/') AND action IN ('skip', 'email')
UNION ALL
SELECT src, dst, 'converted' FROM pairs WHERE done_at IS NOT NULL
