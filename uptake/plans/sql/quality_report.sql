-- uses: null_violations duplicate_keys unaccepted_values
WITH required(model_name, names) AS (
    VALUES ('stg_accounts', ['account_id', 'district_id', 'opened_date']),
           ('stg_clients', ['client_id']), ('stg_dispositions', ['disp_id']),
           ('stg_transactions', ['trans_id', 'account_id', 'amount']),
           ('stg_loans', ['loan_id', 'account_id']), ('stg_cards', ['card_id']),
           ('stg_districts', ['district_id']), ('stg_orders', ['order_id']),
           ('account_owner', ['account_id']), ('account_transactions', ['trans_id', 'account_id']),
           ('latest_owner_card', ['account_id']),
           ('transaction_features', ['account_id', 'avg_balance', 'account_age_days']),
           ('account_demographics', ['account_id']), ('account_products', ['account_id']),
           ('propensity_mart', ['account_id', 'adopted_credit_product'])
),
findings(model_name, column_name, check_name, found) AS (
    SELECT model_name, unnest(names), 'not_null', 0 FROM required
    UNION ALL SELECT model_name, column_name, 'not_null', 1 FROM null_violations
    UNION ALL SELECT model_name, names[1], 'unique', 0
    FROM required WHERE model_name <> 'account_transactions'
    UNION ALL SELECT model_name, column_name, 'unique', 1 FROM duplicate_keys
    UNION ALL SELECT 'stg_loans', 'loan_status', 'accepted_values', 0
    UNION ALL SELECT 'stg_dispositions', 'disp_type', 'accepted_values', 0
    UNION ALL SELECT model_name, column_name, 'accepted_values', 1 FROM unaccepted_values
    UNION ALL SELECT 'propensity_mart', 'adopted_credit_product', 'label_is_binary', count(*)
    FROM propensity_mart WHERE (adopted_credit_product IN (0, 1)) IS NOT TRUE
    UNION ALL SELECT 'propensity_mart', 'account_id', 'no_bad_loans', count(*)
    FROM loan_labels SEMI JOIN propensity_mart USING (account_id) WHERE label_raw = -1
)
SELECT model_name, column_name, check_name, sum(found)::BIGINT AS failures, sum(found) = 0 AS passed
FROM findings GROUP BY ALL
