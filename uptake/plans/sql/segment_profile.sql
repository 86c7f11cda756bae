-- uses: scored_accounts propensity_mart
SELECT segment, count(*) AS accounts, avg(score) AS mean_score, avg(client_age) AS mean_age,
       avg(avg_balance) AS mean_balance, avg(avg_monthly_transaction_count) AS mean_monthly_count,
       avg(if(has_card, 1, 0)) AS card_share, avg(adopted_credit_product) AS adopter_share
FROM scored_accounts JOIN propensity_mart USING (account_id) GROUP BY segment
