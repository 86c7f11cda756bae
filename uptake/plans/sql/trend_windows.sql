-- uses: stg_transactions
SELECT trans_id, account_id, trans_date, max_trans_date,
       avg(amount) FILTER (max_trans_date - trans_date <= 90) OVER own AS avg_amount_last_90d,
       avg(amount) FILTER (max_trans_date - trans_date BETWEEN 91 AND 180) OVER own
           AS avg_amount_prior_90d,
       avg_amount_last_90d / nullif(avg_amount_prior_90d, 0) AS transaction_trend
FROM (SELECT *, max(trans_date) FILTER (account_id IS NOT NULL) OVER (PARTITION BY account_id)
                    AS max_trans_date
      FROM stg_transactions)
WINDOW own AS (PARTITION BY account_id)
