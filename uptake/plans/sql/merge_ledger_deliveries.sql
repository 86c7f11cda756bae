-- uses: delivered_postings
SELECT DISTINCT ON (trans_id) * EXCLUDE (file_id, line_no), file_id AS source_file_id
FROM (FROM bank_trans UNION ALL BY NAME FROM delivered_postings)
WHERE trans_id IS NOT NULL
ORDER BY trans_id, file_id DESC NULLS LAST, line_no DESC
