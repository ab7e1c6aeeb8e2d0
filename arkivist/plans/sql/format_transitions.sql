SELECT input.pronom AS in_code, output.pronom AS out_code, count(*) AS events, count(DISTINCT input.filename) AS files
FROM (SELECT DISTINCT * FROM conversion_events) GROUP BY 1, 2
