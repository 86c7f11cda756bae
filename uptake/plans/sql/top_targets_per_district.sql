-- uses: scored_accounts
SELECT district_id, a2 AS district_name,
       row_number() OVER (PARTITION BY district_id ORDER BY score DESC, account_id)::INT
           AS district_rank,
       account_id, score, segment
FROM scored_accounts JOIN bank_account USING (account_id) JOIN bank_district ON a1 = district_id
QUALIFY district_rank <= 10
