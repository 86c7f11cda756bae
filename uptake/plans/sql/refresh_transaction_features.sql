-- uses: merge_ledger_deliveries stg_accounts
WITH postings AS (
    SELECT 'merged ledger' AS scope, account_id, decoded AS trans_date, type AS trans_type, amount,
           balance, opened_date
    FROM merge_ledger_deliveries
    LEFT JOIN calendar USING (date) LEFT JOIN stg_accounts USING (account_id)
)
SELECT * EXCLUDE (scope) FROM ($behaviour) WHERE account_id IS NOT NULL
