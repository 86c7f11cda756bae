WITH links(child_table, child_column, parent_table, id) AS (
    SELECT 'bank_trans', 'account_id', 'bank_account', account_id FROM bank_trans
    UNION ALL SELECT 'bank_loan', 'account_id', 'bank_account', account_id FROM bank_loan
    UNION ALL SELECT 'bank_order', 'account_id', 'bank_account', account_id FROM bank_order
    UNION ALL SELECT 'bank_disp', 'account_id', 'bank_account', account_id FROM bank_disp
    UNION ALL SELECT 'bank_disp', 'client_id', 'bank_client', client_id FROM bank_disp
    UNION ALL SELECT 'bank_card', 'disp_id', 'bank_disp', disp_id FROM bank_card
    UNION ALL SELECT 'bank_account', 'district_id', 'bank_district', district_id FROM bank_account
    UNION ALL SELECT 'bank_client', 'district_id', 'bank_district', district_id FROM bank_client
),
parents(parent_table, id) AS (
    SELECT 'bank_account', account_id FROM bank_account
    UNION ALL SELECT 'bank_client', client_id FROM bank_client
    UNION ALL SELECT 'bank_disp', disp_id FROM bank_disp
    UNION ALL SELECT 'bank_district', a1 FROM bank_district
)
SELECT child_table, child_column, parent_table, id AS missing_id, count(*) AS row_count
FROM links ANTI JOIN parents USING (parent_table, id) WHERE id IS NOT NULL GROUP BY ALL
