-- uses: delivered_cells feeds
SELECT file_id, file_name, line_no, map(list(column_name), list(nullif(cell, ''))) AS cells
FROM delivered_cells JOIN feeds USING (file_name)
WHERE binds
GROUP BY ALL
HAVING bool_and(CASE WHEN column_name IN integers THEN kind IN ('empty', 'integer')
                     WHEN column_name IN doubles THEN kind <> 'text' ELSE true END)
