SELECT 'stg_loans' AS model_name, 'loan_status' AS column_name, status AS bad_value,
       count(*) AS row_count
FROM bank_loan WHERE status NOT IN ('A', 'B', 'C', 'D') GROUP BY status
UNION ALL
SELECT 'stg_dispositions', 'disp_type', type, count(*)
FROM bank_disp WHERE type NOT IN ('OWNER', 'DISPONENT') GROUP BY type
