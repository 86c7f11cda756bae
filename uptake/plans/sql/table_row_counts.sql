SELECT 'bank_account' AS table_name, count(*) AS row_count FROM bank_account
UNION ALL SELECT 'bank_client', count(*) FROM bank_client
UNION ALL SELECT 'bank_disp', count(*) FROM bank_disp
UNION ALL SELECT 'bank_trans', count(*) FROM bank_trans
UNION ALL SELECT 'bank_loan', count(*) FROM bank_loan
UNION ALL SELECT 'bank_card', count(*) FROM bank_card
UNION ALL SELECT 'bank_district', count(*) FROM bank_district
UNION ALL SELECT 'bank_order', count(*) FROM bank_order
