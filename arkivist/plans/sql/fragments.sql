-- Shared common table expressions for the reference statements.

-- part: doc
doc_table AS (
  SELECT table_pos, folder, len(struct_extract(columns, 'column')) AS n_columns
  FROM archive_catalog WHERE name = 'DOKFIL' ORDER BY table_pos LIMIT 1
),
doc AS (
  SELECT row_seq, raw_path, regexp_replace(regexp_replace(raw_path, '/+', '/', 'g'), '^/', '') AS path
  FROM (
    SELECT r.row_seq,
           coalesce(r.c26, '') || '/' || coalesce(r.c27, '') || coalesce(r.c28, '') ||
           CASE WHEN coalesce(length(r.c29), 0) > 0 THEN '.' || r.c29 ELSE '.' END AS raw_path
    FROM archive_rows r JOIN doc_table d ON r.folder = d.folder
  )
)

-- part: reconcile
{{doc}},
present AS (SELECT d.row_seq, d.path, l.length FROM doc d JOIN doc_listing l ON d.path = l.path),
missing AS (
  SELECT d.row_seq, d.path FROM doc d
  WHERE NOT EXISTS (SELECT 1 FROM doc_listing l WHERE l.path = d.path)
),
orphans AS (
  SELECT l.path, l.length FROM doc_listing l
  WHERE NOT EXISTS (SELECT 1 FROM doc d WHERE d.path = l.path) AND NOT regexp_matches(l.path, '(^|/)\.')
)

-- part: routed
ident_in AS (SELECT DISTINCT * FROM ident_reports WHERE pass = 'input'),
matches AS (
  SELECT filename, filesize, pos::INTEGER AS pos, matches[pos].id AS code, matches[pos].format AS format
  FROM (SELECT filename, filesize, matches, generate_subscripts(matches, 1) AS pos FROM ident_in)
),
pol AS (
  SELECT code, arg_max(name, entry_pos) AS name, arg_max("convert", entry_pos) AS action
  FROM format_policy GROUP BY code
),
routed AS (
  SELECT m.filename, m.filesize, m.pos, m.code, m.format,
         coalesce(p.name, 'unknown...') AS name, coalesce(p.action, 'skip') AS action,
         p.code IS NULL AS is_new
  FROM matches m LEFT JOIN pol p ON m.code = p.code
)

-- part: msg_iso
msg_iso AS (
  SELECT path, date,
    CASE
      WHEN regexp_full_match(s, '\d{1,2} [A-Za-z]{3} \d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]\d{4}')
           AND mon > 0 AND try_strptime(wdate, '%Y-%m-%d') IS NOT NULL
        THEN wdate || 'T' || regexp_extract(s, ' (\d{2}:\d{2}:\d{2}) ', 1)
             || regexp_extract(s, '([+-]\d{2})\d{2}$', 1) || ':' || regexp_extract(s, '[+-]\d{2}(\d{2})$', 1)
      WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
           AND try_strptime(substr(s, 1, 10), '%Y-%m-%d') IS NOT NULL
        THEN substr(s, 1, 10) || 'T' || substr(s, 12, 8) || '+00:00'
    END AS iso
  FROM (
    SELECT path, date, s, mon,
           regexp_extract(s, '^\d{1,2} [A-Za-z]{3} (\d{4})', 1) || '-' || lpad(mon::VARCHAR, 2, '0') || '-'
             || lpad(regexp_extract(s, '^(\d{1,2})', 1), 2, '0') AS wdate
    FROM (
      SELECT path, date, s,
             coalesce(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                                    regexp_extract(s, '^\d{1,2} ([A-Za-z]{3}) ', 1)), 0) AS mon
      FROM (SELECT path, date, regexp_replace(date, '^[A-Za-z]+, ', '') AS s FROM messages)
    )
  )
)

-- part: facts
{{reconcile}},
{{routed}},
{{msg_iso}},
present_paths AS (SELECT DISTINCT path FROM present),
office_ok AS (
  SELECT DISTINCT d.src AS path
  FROM dispatches d JOIN (SELECT DISTINCT src, t1 FROM completions) c ON c.src = d.src
  WHERE c.t1 >= d.t0 AND c.t1 <= d.t0 + INTERVAL 360 SECOND
),
out_names AS (SELECT DISTINCT filename FROM ident_reports WHERE pass = 'output'),
facts0 AS (
  SELECT r.filename AS path, r.filesize, r.pos, r.code, r.format, r.name, r.action, r.is_new,
    (r.action = 'libreoffice' AND o.path IS NULL) AS timed_out,
    ((r.action = 'libreoffice' AND o.path IS NOT NULL) OR (r.action = 'email' AND mi.iso IS NOT NULL)) AS converted,
    CASE WHEN r.action IN ('libreoffice', 'email') THEN
      (CASE WHEN contains(r.filename, '/') THEN regexp_extract(r.filename, '^(.*)/', 1) || '/' ELSE '' END)
      || regexp_replace(regexp_extract(r.filename, '([^/]*)$', 1), '^(.+)\.[^.]*$', '\1')
      || CASE WHEN r.action = 'libreoffice' THEN '.pdf' ELSE '.txt' END
    END AS new_path
  FROM routed r
  JOIN present_paths pp ON pp.path = r.filename
  LEFT JOIN office_ok o ON o.path = r.filename
  LEFT JOIN msg_iso mi ON mi.path = r.filename
),
facts AS (
  SELECT f.*, CASE WHEN f.converted THEN 'converted' ELSE 'unconverted' END AS outcome,
         f.converted AND NOT EXISTS (SELECT 1 FROM out_names o WHERE o.filename = f.new_path) AS no_output
  FROM facts0 f
),
outcomes AS (
  SELECT p.row_seq, f.path, f.pos, f.code, f.action, f.outcome, f.timed_out, f.is_new, f.no_output, f.name
  FROM present p JOIN facts f ON f.path = p.path
)

-- part: pairs
pairs AS (
  SELECT d.dispatch_id, d.src, d.dst, d.code, d.t0,
         min(CASE WHEN c.t1 >= d.t0 AND c.t1 <= d.t0 + INTERVAL 900 SECOND THEN c.t1 END) AS done_at,
         bool_or(c.t1 > d.t0 + INTERVAL 900 SECOND) AS after_limit
  FROM dispatches d LEFT JOIN (SELECT DISTINCT src, t1 FROM completions) c ON c.src = d.src
  GROUP BY d.dispatch_id, d.src, d.dst, d.code, d.t0
)
