-- uses: stg_dispositions stg_loans stg_orders account_demographics propensity_mart
-- The first column of every row of the fifteen checked models.
SELECT 'stg_accounts' AS model_name, 'account_id' AS column_name, account_id AS id FROM stg_accounts
UNION ALL SELECT 'stg_clients', 'client_id', client_id FROM stg_clients
UNION ALL SELECT 'stg_dispositions', 'disp_id', disp_id FROM stg_dispositions
UNION ALL SELECT 'stg_transactions', 'trans_id', trans_id FROM stg_transactions
UNION ALL SELECT 'stg_loans', 'loan_id', loan_id FROM stg_loans
UNION ALL SELECT 'stg_cards', 'card_id', card_id FROM stg_cards
UNION ALL SELECT 'stg_districts', 'district_id', district_id FROM stg_districts
UNION ALL SELECT 'stg_orders', 'order_id', order_id FROM stg_orders
UNION ALL SELECT 'account_owner', 'account_id', account_id FROM account_owner
UNION ALL SELECT 'account_transactions', 'trans_id', trans_id FROM account_transactions
UNION ALL SELECT 'latest_owner_card', 'account_id', account_id FROM latest_owner_card
UNION ALL SELECT 'transaction_features', 'account_id', account_id FROM transaction_features
UNION ALL SELECT 'account_demographics', 'account_id', account_id FROM account_demographics
UNION ALL SELECT 'account_products', 'account_id', account_id FROM account_products
UNION ALL SELECT 'propensity_mart', 'account_id', account_id FROM propensity_mart
