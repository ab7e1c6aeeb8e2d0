SELECT filename, arg_min(code, struct_pack(c := code, f := format)) AS code,
       arg_min(format, struct_pack(c := code, f := format)) AS format
FROM (SELECT DISTINCT filename, matches[1].id AS code, matches[1].format AS format
      FROM ident_reports WHERE pass = 'input' AND len(matches) > 0)
GROUP BY filename
