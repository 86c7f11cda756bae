-- uses: account_transactions
WITH quarter_ends AS (
    SELECT (unnest(generate_series(date_trunc('quarter', min(trans_date)), max(trans_date),
                                   INTERVAL 3 MONTH)) + INTERVAL 3 MONTH)::DATE - 1 AS scope
    FROM account_transactions
),
postings AS (FROM account_transactions JOIN quarter_ends ON trans_date <= scope)
SELECT * RENAME (scope AS snapshot_date) FROM ($behaviour) WHERE account_id IS NOT NULL
