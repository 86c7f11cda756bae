-- uses: account_transactions
SELECT account_id, count(*) AS early_count, list_sort(list(trans_date))[3] AS activated_date
FROM account_transactions WHERE trans_date - opened_date <= 90
GROUP BY account_id HAVING early_count >= 3
