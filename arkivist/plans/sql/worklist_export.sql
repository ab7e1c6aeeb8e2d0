WITH {{facts}}
SELECT path AS src, pos, min(code) AS code, arg_min(action, code) AS action, arg_min(new_path, code) AS dst
FROM facts WHERE action IN ('libreoffice', 'email') GROUP BY path, pos
