-- uses: stg_transactions stg_accounts
SELECT trans_id, account_id, trans_date, trans_type, amount, balance, k_symbol, opened_date
FROM stg_transactions LEFT JOIN stg_accounts USING (account_id)
