SELECT name, count(*) AS entries, arg_min(folder, table_pos) AS chosen_folder,
       list(folder ORDER BY table_pos) AS folders
FROM archive_catalog GROUP BY name HAVING count(*) >= 2
