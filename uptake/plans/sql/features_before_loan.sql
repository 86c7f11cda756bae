-- uses: account_transactions stg_loans
WITH postings AS (
    SELECT *, 'kept rows' AS scope
    FROM account_transactions
    LEFT JOIN (SELECT account_id, min(loan_date) AS cutoff_date FROM stg_loans GROUP BY account_id)
    USING (account_id)
    WHERE cutoff_date IS NULL OR trans_date < cutoff_date
)
SELECT * EXCLUDE (scope, days_to_cutoff)
         REPLACE (ifnull(days_to_cutoff, days_since_last_transaction)
                      AS days_since_last_transaction)
FROM (SELECT account_id, cutoff_date, cutoff_date - max(trans_date) AS days_to_cutoff
      FROM postings GROUP BY account_id, cutoff_date)
JOIN ($behaviour) USING (account_id)
