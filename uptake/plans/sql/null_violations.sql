-- uses: model_keys
SELECT model_name, column_name, id AS row_id FROM model_keys WHERE id IS NULL
UNION ALL SELECT 'stg_accounts', 'district_id', account_id
FROM stg_accounts WHERE district_id IS NULL
UNION ALL SELECT 'stg_accounts', 'opened_date', account_id
FROM stg_accounts WHERE opened_date IS NULL
UNION ALL SELECT 'stg_transactions', 'account_id', trans_id
FROM stg_transactions WHERE account_id IS NULL
UNION ALL SELECT 'stg_transactions', 'amount', trans_id
FROM stg_transactions WHERE amount IS NULL
UNION ALL SELECT 'stg_loans', 'account_id', loan_id
FROM stg_loans WHERE account_id IS NULL
UNION ALL SELECT 'account_transactions', 'account_id', trans_id
FROM account_transactions WHERE account_id IS NULL
UNION ALL SELECT 'transaction_features', 'avg_balance', account_id
FROM transaction_features WHERE avg_balance IS NULL
UNION ALL SELECT 'transaction_features', 'account_age_days', account_id
FROM transaction_features WHERE account_age_days IS NULL
UNION ALL SELECT 'propensity_mart', 'adopted_credit_product', account_id
FROM propensity_mart WHERE adopted_credit_product IS NULL
