SELECT dst, count(*) AS n_dispatches FROM dispatches d
WHERE NOT EXISTS (SELECT 1 FROM ident_reports i WHERE i.pass = 'output' AND i.filename = d.dst)
GROUP BY dst
