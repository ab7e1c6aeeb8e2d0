WITH {{facts}},
nc AS (SELECT code, min(row_seq * 1000000 + pos) AS first FROM outcomes WHERE is_new GROUP BY code)
SELECT code, row_number() OVER (ORDER BY first, code) AS "order", code || ': 1 forekomster' AS line FROM nc
