-- uses: delivered_cells feeds
SELECT file_name, column_name,
       count(*) FILTER (kind = 'empty') AS empty_count,
       count(*) FILTER (kind = 'integer') AS integer_count,
       count(*) FILTER (kind = 'decimal') AS decimal_count,
       count(*) FILTER (kind = 'text') AS text_count,
       CASE WHEN text_count > 0 OR integer_count + decimal_count = 0 THEN 'string'
            WHEN decimal_count > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
FROM (SELECT file_name, column_name, kind FROM delivered_cells
      UNION ALL SELECT file_name, unnest(header), NULL FROM delivered_lines WHERE line_no = 1)
SEMI JOIN feeds USING (file_name)
GROUP BY file_name, column_name
