-- uses: accepted_lines
SELECT table_name, file_count, row_count, line_count - row_count AS rejected_count
FROM (SELECT table_name,
             (SELECT count(*) FROM bank_file WHERE file_name = feeds.file_name) AS file_count,
             (SELECT count(*) FROM accepted_lines WHERE file_name = feeds.file_name) AS row_count,
             (SELECT count(*) FROM delivered_lines
              WHERE file_name = feeds.file_name AND line_no > 1) AS line_count
      FROM feeds)
