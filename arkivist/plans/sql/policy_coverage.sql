WITH {{routed}},
acts AS (SELECT unnest(['skip', 'libreoffice', 'email']) AS action)
SELECT a.action,
       (SELECT count(DISTINCT code) FROM pol p WHERE p.action = a.action) AS policy_codes,
       (SELECT count(DISTINCT code) FROM routed r WHERE r.action = a.action) AS codes_met,
       (SELECT count(*) FROM routed r WHERE r.action = a.action) AS matches,
       (SELECT count(DISTINCT code) FROM routed r WHERE r.action = a.action AND r.is_new) AS unknown_codes
FROM acts a
