WITH {{facts}},
per AS (
  SELECT outcome, code, count(*) AS n, min(name) AS name, min(row_seq) AS first_seq FROM outcomes GROUP BY outcome, code
)
SELECT outcome, code, n, name, first_seq,
       row_number() OVER (PARTITION BY outcome ORDER BY first_seq, code) AS "order",
       CASE WHEN length(code) < 10 THEN rpad(code, 10, ' ') ELSE code END || chr(9) || n::VARCHAR || chr(9) || name AS line
FROM per
