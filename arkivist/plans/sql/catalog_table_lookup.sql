SELECT table_pos, folder, len(struct_extract(columns, 'column'))::INTEGER AS n_columns,
       'c' || (len(struct_extract(columns, 'column')) + 1)::VARCHAR AS new_column
FROM archive_catalog WHERE name = 'DOKFIL' ORDER BY table_pos LIMIT 1
