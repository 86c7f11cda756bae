-- uses: transaction_features
SELECT * FROM transaction_features WHERE account_id IS NOT NULL
