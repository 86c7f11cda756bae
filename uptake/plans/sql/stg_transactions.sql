-- uses: calendar
SELECT trans_id, account_id, decoded AS trans_date, type AS trans_type, operation, amount, balance,
       k_symbol, bank AS counterpart_bank, account AS counterpart_account
FROM bank_trans LEFT JOIN calendar USING (date)
