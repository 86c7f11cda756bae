-- uses: stg_transactions
SELECT ifnull(strftime(trans_date, '%Y-%m'), 'unknown') AS trans_month, count(*) AS row_count,
       count(*) - count(account_id) AS null_accounts,
       count(account_id) - count(known.account_id) AS unknown_accounts,
       count(*) - count(amount) AS null_amounts,
       count(DISTINCT trans_id) FILTER (copies > 1) AS repeated_ids
FROM (SELECT *, count(*) OVER (PARTITION BY trans_id) AS copies FROM stg_transactions)
LEFT JOIN bank_account AS known USING (account_id)
GROUP BY trans_month
