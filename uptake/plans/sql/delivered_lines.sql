-- The non-empty lines of every file, the header being line 1, with their fields unless the quoting
-- is broken. The quoting is sound if the fields that were found add up to the whole line again.
WITH numbered AS (
    SELECT file_id, file_name, unnest(lines) || ';' AS line,
           generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, [line FOR line IN regexp_split_to_array(
                         regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') IF line <> ''] AS lines
          FROM bank_file)
),
split AS (
    SELECT file_id, file_name, line_no,
           CASE WHEN array_to_string(found, ';') || ';' = line THEN
               [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN found]
           END AS fields
    FROM (SELECT *, regexp_extract_all(line, '("(?:[^"]|"")*"|[^;"]*);', 1) AS found FROM numbered)
)
SELECT split.*, header
FROM split
JOIN (SELECT file_id, [lower(name) FOR name IN fields] AS header FROM split WHERE line_no = 1)
USING (file_id)
