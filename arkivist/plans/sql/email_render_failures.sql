WITH {{facts}}
SELECT f.path, CASE WHEN m.path IS NULL THEN 'no_message' ELSE 'bad_date' END AS reason
FROM (SELECT DISTINCT path FROM outcomes WHERE action = 'email' AND outcome = 'unconverted') f
LEFT JOIN messages m ON m.path = f.path
