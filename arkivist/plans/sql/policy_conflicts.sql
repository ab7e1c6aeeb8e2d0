WITH {{routed}},
per_code AS (
  SELECT code, count(*) AS n_entries, max(entry_pos) AS last_pos, count(DISTINCT (name, "convert")) AS n_variants
  FROM format_policy GROUP BY code HAVING count(*) >= 2
),
met AS (SELECT code, count(*) AS n FROM matches GROUP BY code)
SELECT p.code, p.entry_pos, p.name, p."convert" AS action, p.entry_pos = c.last_pos AS wins, c.n_entries,
       c.n_variants > 1 AS differs, coalesce(m.n, 0) AS n_matches
FROM format_policy p JOIN per_code c ON c.code = p.code LEFT JOIN met m ON m.code = p.code
