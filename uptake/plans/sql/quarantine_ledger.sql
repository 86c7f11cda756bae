-- uses: stg_transactions
SELECT trans_id, 'repeat' AS reason, count(*) - 1 AS row_count
FROM bank_trans GROUP BY trans_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT trans_id,
       CASE WHEN account_id IS NULL THEN 'null_account'
            WHEN known.account_id IS NULL THEN 'unknown_account'
            WHEN trans_date IS NULL THEN 'bad_date'
            WHEN amount IS NULL THEN 'null_amount' END AS reason, 1
FROM stg_transactions LEFT JOIN bank_account AS known USING (account_id)
WHERE reason IS NOT NULL
