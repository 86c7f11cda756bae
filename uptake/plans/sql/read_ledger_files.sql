-- uses: delivered_postings
SELECT * EXCLUDE (line_no) FROM delivered_postings
