-- uses: transaction_features account_owner account_products loan_labels
SELECT *,
       EXISTS (FROM loan_labels WHERE account_id = f.account_id AND label_raw = 1)::INT
           AS adopted_credit_product
FROM transaction_features AS f
LEFT JOIN (SELECT DISTINCT ON (account_id)
                  account_id, gender, client_age, statement_frequency, COLUMNS('^district_[^i]')
           FROM account_owner ORDER BY account_id, client_id NULLS LAST) USING (account_id)
LEFT JOIN account_products USING (account_id)
WHERE account_id IS NOT NULL
  AND NOT EXISTS (FROM loan_labels WHERE account_id = f.account_id AND label_raw = -1)
