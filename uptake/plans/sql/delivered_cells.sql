-- uses: delivered_lines
-- Each field of the lines that fit their header, with the kind of value it holds. Of
-- several fields of one name, the first binds.
SELECT *, CASE WHEN cell = '' THEN 'empty'
               WHEN cell SIMILAR TO '-?[0-9]+' AND try_cast(cell AS BIGINT) IS NOT NULL
                   THEN 'integer'
               WHEN cell SIMILAR TO '-?[0-9]+(\.[0-9]+)?' THEN 'decimal'
               ELSE 'text' END AS kind
FROM (SELECT file_id, file_name, line_no, unnest(header) AS column_name, unnest(fields) AS cell,
             list_position(header, unnest(header)) = generate_subscripts(header, 1) AS binds
      FROM delivered_lines WHERE line_no > 1 AND len(fields) = len(header))
