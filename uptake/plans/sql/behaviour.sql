-- The twelve features over `postings`, which the statement around this one defines. Each `scope` is
-- a ledger of its own, with its own latest date.
SELECT scope, account_id,
       count(*) AS total_transaction_count,
       last_day - opened_date AS account_age_days,
       count(*) / nullif(date_diff('month', opened_date, last_day), 0)
           AS avg_monthly_transaction_count,
       avg(amount) AS avg_transaction_amount,
       sum(if(trans_type = 'PRIJEM', amount, 0)) AS total_credit_amount,
       sum(if(trans_type IN ('VYDAJ', 'VYBER'), amount, 0)) AS total_debit_amount,
       total_credit_amount / nullif(total_debit_amount, 0) AS credit_debit_ratio,
       avg(balance) AS avg_balance,
       stddev_samp(balance) AS balance_volatility,
       min(balance) AS min_balance_ever,
       ledger_day - last_day AS days_since_last_transaction,
       avg(amount) FILTER (account_id IS NOT NULL AND last_day - trans_date <= 90)
           / nullif(avg(amount) FILTER (last_day - trans_date BETWEEN 91 AND 180), 0)
           AS transaction_trend
FROM (SELECT *, max(trans_date) OVER (PARTITION BY scope, account_id) AS last_day,
             max(trans_date) OVER (PARTITION BY scope) AS ledger_day
      FROM postings)
GROUP BY scope, account_id, opened_date, last_day, ledger_day
