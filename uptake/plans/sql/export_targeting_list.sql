-- uses: scored_accounts
SELECT row_number() OVER (ORDER BY score DESC, account_id) AS target_rank, *
FROM scored_accounts WHERE score >= 0.70
