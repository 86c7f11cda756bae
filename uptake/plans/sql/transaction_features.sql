-- uses: account_transactions
WITH postings AS (SELECT *, 'whole ledger' AS scope FROM account_transactions)
SELECT * EXCLUDE (scope) FROM ($behaviour)
