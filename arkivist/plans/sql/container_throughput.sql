SELECT container, count(*) AS events, count(DISTINCT input.filename) AS files,
       count(*) FILTER (WHERE output.pronom IS NOT NULL AND output.filename <> input.filename) AS converted,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM (SELECT DISTINCT * FROM conversion_events) GROUP BY container
