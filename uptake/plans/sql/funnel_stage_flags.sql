-- uses: active_accounts loan_labels
SELECT account_id, is_active, has_bad_loan, is_active AND NOT has_bad_loan AS is_eligible,
       is_adopted
FROM (SELECT account_id,
             EXISTS (FROM active_accounts WHERE account_id = a.account_id) AS is_active,
             EXISTS (FROM loan_labels WHERE account_id = a.account_id AND label_raw = -1)
                 AS has_bad_loan,
             EXISTS (FROM loan_labels WHERE account_id = a.account_id AND label_raw = 1)
                 AS is_adopted
      FROM bank_account AS a)
