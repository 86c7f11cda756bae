-- uses: merge_ledger_deliveries
SELECT * RENAME (source_file_id AS file_id)
FROM merge_ledger_deliveries WHERE source_file_id IS NOT NULL
