WITH {{doc}}
SELECT c.table_pos, c.folder, c.name,
       (len(struct_extract(c.columns, 'column')) + CASE WHEN c.folder = d.folder THEN 1 ELSE 0 END)::INTEGER AS n_columns,
       CASE WHEN c.folder = d.folder THEN 'filreferanse' ELSE struct_extract(c.columns, 'column')[-1].name END AS last_name,
       CASE WHEN c.folder = d.folder THEN 'VARCHAR(255)' ELSE struct_extract(c.columns, 'column')[-1].type END AS last_type
FROM archive_catalog c LEFT JOIN doc_table d ON d.folder = c.folder
