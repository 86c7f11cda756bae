-- uses: account_transactions
SELECT DISTINCT * FROM account_transactions
