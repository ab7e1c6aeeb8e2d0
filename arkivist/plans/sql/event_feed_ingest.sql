SELECT received_at, container, input.filename AS in_file,
       CASE WHEN regexp_full_match(input.filesize, '[0-9]+') THEN try_cast(input.filesize AS BIGINT) END AS in_size,
       input.pronom AS in_code, output.filename AS out_file,
       CASE WHEN regexp_full_match(output.filesize, '[0-9]+') THEN try_cast(output.filesize AS BIGINT) END AS out_size,
       output.pronom AS out_code,
       coalesce(output.pronom IS NOT NULL AND output.filename <> input.filename, false) AS converted
FROM (SELECT DISTINCT * FROM conversion_events)
